"""Mix sources to target weights, using full epochs followed by weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each document's key is
an exponential random value divided by its quality, and each source's documents are selected in ascending key order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_replace,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from balcao.llm.quality import count_words
from balcao.llm.tables import stored
from balcao.llm.tasks import to_valid_text, unique_column_name
from balcao.operators.joins import lookup_join

_MIN_QUALITY = 1e-6
# Initial buckets per unit of log(key), and sub-buckets per bucket at each refinement. Powers of two nest exactly.
_FIRST_SCALE, _FAN_OUT = 4, 128


@dataclass(frozen=True)
class Mixture:
    """Source weights and sampling limits for a data mixture.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a sequence cycled over
    the sources sorted by name, nulls last. A total of ``budget`` times the corpus word count is allocated by weight.
    Each source is capped at ``max_epochs`` times its own word count, and any excess is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and no weight, budget or number of epochs may be negative."
            )


def prose_share(text: Column) -> Column:
    """Return a cheap quality score: the fraction of characters other than ASCII uppercase, digits or punctuation."""
    return try_divide(length(regexp_replace(text, r"[!-`{-~]+", "")), length(text))


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    quality: Column | None = None,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and the number of ``copies`` to emit.

    Every document gets one copy per full epoch of its source. To fill the remainder, whole documents are selected
    in sampling key order while that moves the total closer to the target, so each source ends within half a
    document of its target. Keys are derived from the id, text and seed, so reruns are deterministic.

    ``size`` defaults to the word count but can be a token count column. ``quality`` defaults to :func:`prose_share`;
    documents with null or non-positive quality are sampled last. Null text has size 0, and a null source forms its
    own group. Rows with the same id, text and quality share a key and are selected or skipped together.
    Empty input gives empty output, and existing columns with any of the four names are overwritten.
    """
    text = to_valid_text(text_col)
    size = coalesce(
        (count_words(text) if size is None else size).cast("bigint"), lit(0)
    )
    weight = nanvl(
        (prose_share(text) if quality is None else quality).cast("double"), lit(0.0)
    )
    uniform = (
        shiftrightunsigned(xxhash64(id_col, text, lit(mixture.seed)), 12) + 0.5
    ) / 2**52
    sampling_key = -log(uniform) / greatest(weight, lit(_MIN_QUALITY))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col(source_col).alias("name"))

    draws = docs.select(
        source_key.alias("source"), sampling_key.alias("key"), size.alias("size")
    )
    draws = stored(draws.groupBy("source", "key").agg(F.sum("size").alias("size")))
    source_targets = stored(_compute_source_targets(draws, mixture))
    plans = source_targets.join(
        _find_cutoff_keys(draws, source_targets), "source", "left"
    )

    join_col = unique_column_name(docs, "source")
    plan_col = unique_column_name(docs, "plan")
    plans = plans.select(
        "source", struct("source_size", "target", "epochs", "last_key")
    ).toDF(join_col, plan_col)
    planned_docs = lookup_join(docs.withColumn(join_col, source_key), plans, [join_col])
    plan = col(plan_col)
    copies = plan["epochs"] + when(
        plan["last_key"].isNotNull() & (sampling_key <= plan["last_key"]), 1
    ).otherwise(0)
    columns = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return planned_docs.withColumns(columns).drop(join_col, plan_col)


def apply_mix_plan(planned_docs: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_mix` into one row per copy, with a zero-based ``epoch`` column."""
    epochs = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return planned_docs.withColumn("epoch", explode(epochs))


def _compute_source_targets(draws: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target size. The unpartitioned windows process only one row per source."""
    sources = draws.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("draws")
    )
    name = col("source.name")
    weights = mixture.weights
    if isinstance(weights, Mapping):
        weight = coalesce(
            *(
                when(name.eqNullSafe(key), float(value))
                for key, value in weights.items()
            ),
            lit(0.0)
        )
    else:
        source_idx = row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
        weight = get(
            lit([float(value) for value in weights]), source_idx % len(weights)
        )
    ceiling = when(
        col("weight") > 0, col("source_size") * float(mixture.max_epochs)
    ).otherwise(0.0)
    sources = sources.withColumn("weight", weight).withColumn("ceiling", ceiling)

    # Water-filling: redistributing the excess caps the sources with the lowest ceiling-to-weight ratio first.
    # Compute the share per unit weight with the first 0, 1, 2, ... sources capped; the maximum is the final share.
    ratio_window = Window.orderBy(try_divide("ceiling", "weight"), "source")
    full_window = ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = coalesce(
        F.sum("ceiling").over(ratio_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(ratio_window)
        + col("weight")
    )
    share = try_divide(
        mixture.budget * F.sum("source_size").over(full_window) - allocated,
        remaining_weight,
    )
    target = least(col("weight") * F.max("share").over(full_window), "ceiling")
    sources = sources.withColumn("share", share).withColumn("target", target)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    return sources.select(
        "source",
        "source_size",
        "draws",
        "target",
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )


def _find_cutoff_keys(draws: DataFrame, source_targets: DataFrame) -> DataFrame:
    """Find the largest sampling key selected in each source's partial epoch.

    Avoids sorting a whole source in one task. Prefix sums over coarse key buckets locate the bucket containing the
    cutoff, which is then subdivided until it holds only a few documents. The log of an exponential key has density
    at most 1/e regardless of its weight, so each window partition has about a hundred rows for any source size.
    """
    log_key = log(greatest("key", lit(1e-300)))
    max_draws = source_targets.agg(F.max("draws")).first()[0] or 0
    window = Window.partitionBy("source").orderBy("key")
    remainder = col("rest") - (F.sum("size").over(window) - col("size"))
    search_state = source_targets.where("rest > 0").selectExpr(
        "source", "rest", "double(NULL) AS last_key"
    )
    candidates = lookup_join(draws, search_state, ["source"], "inner")
    scale = _FIRST_SCALE
    while scale < max_draws:
        bucket_columns = {"bucket": floor(log_key * scale)}
        buckets = candidates.withColumns(bucket_columns).groupBy(
            "source", "rest", "last_key", "bucket"
        )
        buckets = buckets.agg(F.sum("size").alias("size"), F.max("key").alias("key"))
        buckets = buckets.withColumns(
            {
                "rest": remainder,
                "last_key": coalesce(lag("key").over(window), "last_key"),
            }
        )
        search_state = buckets.where("rest > 0 AND rest <= size").drop("size", "key")
        candidates = lookup_join(
            draws.withColumns(bucket_columns),
            search_state,
            ["source", "bucket"],
            "inner",
        )
        scale *= _FAN_OUT

    last_key = when(col("size") / 2 < remainder, col("key")).otherwise(col("last_key"))
    return (
        candidates.withColumn("last_key", last_key)
        .groupBy("source")
        .agg(F.max("last_key").alias("last_key"))
    )
