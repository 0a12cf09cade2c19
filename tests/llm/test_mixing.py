import math
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, get, lit, when, xxhash64

from balcao.llm import queries
from balcao.llm.mixing import Mixture, plan_mix, apply_mix_plan
from balcao.llm.quality import WORD_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_dir


def compute_expected_targets(source_sizes: dict) -> dict:
    """Compute source targets for weights 5, 2, 1 and a 150% budget, iteratively redistributing any excess over two epochs."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in targets
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_near_targets(rows: list[dict]) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row["size"] == len(re.findall(WORD_PATTERN, row["text"] or ""))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        epochs = {row["taken"] // row["size"] for row in source_rows if row["size"]}
        assert max(epochs, default=0) - min(epochs, default=0) <= 1


def test_edge_cases_meet_targets_regardless_of_partitioning(spark, either_scale):
    rows = [
        *((n, generate_text(n, 5 + n % 60)) for n in range(900)),
        (900, generate_text(0, 30_000)),
        *EDGE_CASE_DOCUMENTS,
    ]
    source_names = lit(["hot", "hot", "hot", "Z", "é", "😀", "￮", "", None])
    source = when(col("doc_id").between(9001, 9003), "wordless").otherwise(
        get(source_names, col("doc_id") % 9)
    )
    docs = documents(spark, rows, "size", "_plan", "key").withColumn("source", source)
    plans = [
        plan_mix(docs, queries.MIXTURE),
        plan_mix(docs.repartition(5), queries.MIXTURE),
    ]
    baseline, repartitioned = (
        plan.withColumn("taken", col("size") * col("copies")).collect()
        for plan in plans
    )
    assert len(baseline) == len(rows) and sorted(map(str, baseline)) == sorted(
        map(str, repartitioned)
    )
    assert_near_targets([row.asDict() for row in baseline])


def test_documents_are_selected_in_sampling_key_order(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "repeat('a ', int(1 + id % 7)) AS text", "'web' AS source"
    )
    mixture = Mixture([1], budget=0.4, seed=3)
    quality = 1 + col("doc_id") % 4
    rows = (
        plan_mix(docs, mixture, quality)
        .withColumn("hash", xxhash64("doc_id", "text", lit(3)))
        .collect()
    )
    rows.sort(
        key=lambda row: -math.log(row.hash % 2**64 / 2**64) / (1 + row.doc_id % 4)
    )
    running_totals = [0, *accumulate(row.size for row in rows)]
    cutoff = min(
        range(len(running_totals)),
        key=lambda count: abs(running_totals[count] - 0.4 * running_totals[-1]),
    )
    assert [row.copies for row in rows] == [1] * cutoff + [0] * (len(rows) - cutoff)


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "'one word each' AS text", "'web' AS source"
    )
    quality = get(lit([1.0, 4.0, None]), col("doc_id") % 3)
    sample_counts = Counter(
        row.doc_id % 3
        for row in apply_mix_plan(
            plan_mix(docs, Mixture([1], budget=0.1), quality)
        ).collect()
    )
    assert (
        sample_counts[0] + sample_counts[1] == 600
        and 2.8 < sample_counts[1] / sample_counts[0] < 4.6
    )


def test_named_weights_and_full_epochs(spark):
    source_expr = "array('books', 'web', 'spam')[id % 3] AS source"
    docs = spark.range(30).selectExpr("id AS doc_id", "'a b' AS text", source_expr)
    mixed_df = apply_mix_plan(
        plan_mix(docs, Mixture({"books": 9, "web": 1}, budget=1.5, max_epochs=3))
    )
    expected = {
        ("books", 0): 10,
        ("books", 1): 10,
        ("books", 2): 10,
        ("web", 0): 10,
        ("web", 1): 5,
    }
    assert Counter((row.source, row.epoch) for row in mixed_df.collect()) == expected


def test_empty_input(spark):
    assert (
        plan_mix(
            documents(spark, []).withColumn("source", lit("web")), queries.MIXTURE
        ).collect()
        == []
    )


def test_query_meets_source_targets(spark):
    rows_by_id = {
        row.doc_id: row.asDict()
        for row in queries.source_mix(spark, get_sample_dir("sf0.01")).collect()
    }
    assert_near_targets(
        [doc | rows_by_id[doc["doc_id"]] for doc in read_sample_rows("documents")]
    )
