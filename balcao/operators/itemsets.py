"""Exact frequent itemset mining for baskets of any size.

The input, ``basket_items``, has one row per ``basket`` and ``item`` and is read several times, so it should be
materialised. MLlib's FP-growth is unsuitable here: it has no maximum itemset size, so a few large,
similar baskets make its runtime prohibitive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from balcao.operators.frames import union_by_name
from balcao.operators.joins import LookupTable, lookup_join
from balcao.operators.ranking import get_top_n_per_group
from balcao.session import materialize, shuffle_partitions

# Approximate maximum number of items per array when counting pairs.
BLOCK_SIZE = 500


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find pairs ``a`` < ``b`` in at least ``min_baskets`` baskets, with ``baskets``, ``baskets_a`` and ``baskets_b``.

    Infrequent items are pruned first. The rest are paired block by block and counted in
    the same task, so only partial counts are shuffled. Baskets larger than one block
    generate only the candidate pairs that other baskets could still make frequent.
    """
    support = basket_items.groupBy("item").count().where(col("count") >= min_baskets)
    frequent_items = LookupTable(support, ["item"])
    pruned = frequent_items.attach(basket_items.select("basket", "item"), "left_semi")
    basket_sizes = pruned.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = LookupTable(
        basket_sizes.where(col("size") > block_size), ["basket"]
    )
    if large_baskets.is_empty:
        counts = _count(_pairs_within_blocks(_blocks(pruned, "basket")))
    else:
        small_basket_pairs = _pairs_within_blocks(
            _blocks(large_baskets.attach(pruned, "left_anti"), "basket")
        )
        counts = _count_pairs_with_large_baskets(
            small_basket_pairs,
            materialize(large_baskets.attach(pruned, "inner")),
            min_baskets,
            block_size,
        )
    pairs = counts.where(col("baskets") >= min_baskets)
    for side in "ab":
        with_support = frequent_items.attach(pairs.withColumnRenamed(side, "item"))
        pairs = with_support.withColumnsRenamed(
            {"item": side, "count": f"baskets_{side}"}
        )
    return pairs.select("a", "b", "baskets", "baskets_a", "baskets_b")


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find sets of 2 to ``max_size`` sorted ``items`` that occur in at least ``min_baskets`` baskets.

    ``baskets`` is the support count, and ``flagged`` counts the baskets where the boolean ``flag`` column is true
    for the whole itemset. Itemsets grow by one item per level, using only candidates built from the previous level's
    frequent itemsets (Apriori), so a basket's subsets are never enumerated. Each level keeps one row per
    basket and frequent itemset, and extends it by joining on basket and item, so no row holds a whole basket.
    """
    pairs = materialize(find_frequent_pairs(basket_items, min_baskets))
    # Order items by ascending support so the most frequent items have no extensions to check.
    ordered_pair = when(
        col("baskets_a") <= col("baskets_b"), array("a", "b")
    ).otherwise(array("b", "a"))
    candidates = pairs.select(ordered_pair.alias("items"))
    pruned = lookup_join(
        basket_items,
        candidates.select(explode("items").alias("item")).distinct(),
        ["item"],
        "left_semi",
    )
    matches = pruned.select(
        "basket", array("item").alias("items"), col("flag").alias("all_flagged")
    )
    levels = []
    for size in range(2, max_size + 1):
        prefix_lookup = LookupTable(
            candidates.withColumn("start", F.slice("items", 1, size - 1)), ["start"]
        )
        if levels and prefix_lookup.is_empty:
            break
        basket_candidates = prefix_lookup.attach(
            matches.withColumnRenamed("items", "start"), "inner"
        )
        extended = basket_candidates.withColumn("item", element_at("items", -1)).join(
            pruned, ["basket", "item"]
        )
        matches = materialize(
            extended.selectExpr(
                "basket", "items", "all_flagged AND flag AS all_flagged"
            )
        )
        counts = matches.groupBy("items").agg(
            count("*").alias("baskets"), count_if("all_flagged").alias("flagged")
        )
        levels.append(counts.where(col("baskets") >= min_baskets))
        candidates = _generate_candidates(levels[-1], size)
    return union_by_name(levels).withColumn("items", sort_array("items"))


def _generate_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates of ``size + 1`` items whose prefix and suffix of ``size`` items are both frequent."""
    heads = itemsets.select(
        F.slice("items", 1, 1).alias("head"),
        F.slice("items", 2, size - 1).alias("overlap"),
    )
    tails = itemsets.select("items", F.slice("items", 1, size - 1).alias("overlap"))
    return lookup_join(heads, tails, ["overlap"], "inner").select(
        concat("head", "items").alias("items")
    )


def _count_pairs_with_large_baskets(
    small_basket_pairs: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    block_size: int,
) -> DataFrame:
    """Return exact counts for a superset of the frequent pairs, across both small and large baskets.

    Pair generation excludes each item from its ``min_baskets - 1`` largest baskets. A frequent pair is still
    generated by the smallest basket containing it (prefix filtering), and the excluded baskets are then
    probed to complete its count. A single oversized basket thus generates no candidates but is still counted.
    """
    excluded = materialize(
        get_top_n_per_group(
            large_basket_items,
            ["item"],
            [desc("size"), "basket"],
            min_baskets - 1,
            "_rank",
        )
    )
    included = large_basket_items.join(excluded, ["basket", "item"], "left_anti")
    with_block_count = included.withColumn("blocks", ceil(col("size") / block_size))
    blocks = _blocks(
        with_block_count.withColumn("block", pmod(xxhash64("item"), "blocks")),
        "basket",
        "blocks",
        "block",
    )
    partial_counts = materialize(
        _count(
            union_by_name(
                [
                    small_basket_pairs,
                    _pairs_within_blocks(blocks),
                    _pairs_across_blocks(blocks),
                ]
            )
        )
    )

    probes = union_by_name(
        lookup_join(
            partial_counts,
            excluded.select(col("item").alias(side), "basket"),
            [side],
            "inner",
        ).select("a", "b", "basket", col(other_side).alias("item"))
        for side, other_side in ("ab", "ba")
    )
    uncounted = (
        probes.join(large_basket_items, ["basket", "item"], "left_semi")
        .select("a", "b", "basket")
        .distinct()
    )
    return (
        union_by_name([partial_counts, _count(uncounted)])
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _blocks(basket_items: DataFrame, *keys: str) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", posexplode("items").alias("position", "a"))
    return exploded.select(
        "a",
        explode(F.slice("items", col("position") + 2, array_size("items"))).alias("b"),
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate item pairs from different blocks of the same basket, distributing block pairs across all partitions."""
    num_partitions = shuffle_partitions(blocks.sparkSession)
    earlier_block = explode(sequence(lit(0), col("block") - 1))
    left = blocks.where(col("block") > 0).select(
        "basket", "block", "items", earlier_block.alias("partner")
    )
    right = blocks.select(
        "basket", col("block").alias("partner"), col("items").alias("others")
    )
    block_pairs = left.join(right, ["basket", "partner"]).repartition(
        num_partitions, "basket", "block", "partner"
    )
    pairs = block_pairs.select(explode("items").alias("x"), "others").select(
        "x", explode("others").alias("y")
    )
    return pairs.select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("baskets"))
