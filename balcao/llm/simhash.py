"""Near-duplicate detection using SimHash, with pigeonring filtering of candidate pairs.

The pigeonring principle is from Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search"
(2018). Arrange the ``m`` segments of a fingerprint in a ring. If two fingerprints differ in at most ``d`` bits, there
is a segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from balcao.llm.arrays import mark_run_starts
from balcao.llm.tables import stored
from balcao.llm.tasks import (
    to_valid_text,
    unique_column_name,
    with_computed_columns,
    iter_word_blocks,
)
from balcao.operators.components import connected_components
from balcao.operators.joins import lookup_join
from balcao.session import shuffle_partitions

SEED = 42
_SHARD_ROWS = 250_000
_QUARTERS = 4


@dataclass(frozen=True)
class Ring:
    """Pigeonring segments and chain thresholds for a Hamming distance of at most ``max_distance``.

    With ``max_distance + 1`` segments, a viable chain starts with an exactly matching segment and has at most one
    differing bit in the next. Masking out each quarter of that second segment in turn gives 28-bit keys for a
    distance of 3, compared with 16-bit keys from the pigeonhole principle alone.
    """

    max_distance: int

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask of ``length`` consecutive segments beginning at segment ``start``."""
        return sum(
            self._quarter(start * _QUARTERS + i)
            for i in range(min(length, self.segments) * _QUARTERS)
        )

    def probes(self) -> list[tuple[int, int]]:
        """Return (first segment, mask of bits that must match) for each way a viable chain can start."""
        return [
            (
                start,
                self.chain(start, 1)
                | self.chain(start, 2) & ~self._quarter((start + 1) * _QUARTERS + i),
            )
            for start in range(self.segments)
            for i in range(_QUARTERS)
        ]

    def _quarter(self, index: int) -> int:
        n_quarters = self.segments * _QUARTERS
        return 2 ** (64 * (index % n_quarters + 1) // n_quarters) - 2 ** (
            64 * (index % n_quarters) // n_quarters
        )


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half of the XXH64
    hashes of the shingles, including duplicates. A text shorter than ``shingle_words`` words is treated as a single
    shingle. A null text or one without words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        packed = b"".join(
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return with_computed_columns(
        docs,
        partial(map, fingerprint_batch),
        to_valid_text(text_col),
        "fingerprint bigint",
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for block in iter_word_blocks(text.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + block
        shingles = map(
            b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), SEED).to_bytes(8, "little")
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Texts without words are grouped like any others. Rows with duplicate or
    null ids are preserved; a group in which all ids are null has a null ``component_id``. Other columns are
    ignored, and empty input yields empty output.
    """
    texts = docs.select(col(id_col).alias("member"), col(text_col).alias("text"))
    members = stored(with_fingerprint(texts, shingle_words).drop("text"))
    groups = lookup_join(
        members,
        _find_component_representatives(members, max_distance).drop("member"),
        ["fingerprint"],
    )
    return groups.select(
        col("member").alias(id_col), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row from each of the :func:`near_duplicate_groups`: the one with the smallest id, nulls last.

    Ties are broken by a hash of the text, then by the other columns. All columns are returned unchanged.
    """
    key_col = unique_column_name(docs, "key")
    row_col = unique_column_name(docs, "row")
    doc_key = struct(
        isnull(id_col).alias("late"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("hash"),
    )
    texts = docs.select(doc_key.alias("member"), col(text_col).alias("text"))
    members = stored(with_fingerprint(texts, shingle_words).drop("text"))
    representatives = stored(
        _find_component_representatives(members, max_distance)
        .where("member <=> first")
        .select(col("first").alias(key_col))
    )
    tiebreaker = struct("*").dropFields(text_col).cast("string")
    # With identical join key types, the join reuses the aggregate's partitioning and texts are shuffled only once.
    doc_key = doc_key.cast(representatives.schema[key_col].dataType)
    distinct_docs = docs.groupBy(doc_key.alias(key_col)).agg(
        min_by(struct("*"), tiebreaker).alias(row_col)
    )
    return distinct_docs.join(representatives.hint("merge"), key_col).select(
        f"{row_col}.*"
    )


def _find_component_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its smallest ``member``, and its component's smallest as ``first``."""
    distinct = stored(
        members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    links = find_fingerprint_links(distinct.select("fingerprint"), max_distance)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    nodes = lookup_join(distinct, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = (
        nodes.groupBy("root")
        .agg(F.min("member").alias("first"), count("*").alias("size"))
        .where("size > 1")
    )
    return lookup_join(nodes, groups, ["root"]).selectExpr(
        "fingerprint", "member", "coalesce(first, member) AS first"
    )


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 1024
) -> DataFrame:
    """Return enough (``node``, ``parent``) links to preserve the connected components of the distinct ``fingerprints``.

    Fingerprints are bucketed by the ring's probes. Skewed buckets are split into blocks of about ``block_rows`` rows,
    and each pair of blocks forms a separate tile, so no task holds an entire skewed bucket and no link is missed.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("The largest distance must lie between 0 and 15 bits.")
    ring = Ring(max_distance)
    bucket_cols = ["probe", "key"]
    keys = array(
        *(
            col("fingerprint").bitwiseAND(_signed_literal(mask))
            for _, mask in ring.probes()
        )
    )
    bucketed = fingerprints.select("fingerprint", posexplode(keys).alias(*bucket_cols))
    skewed = (
        bucketed.groupBy(*bucket_cols)
        .agg(ceil(count("*") / block_rows).alias("blocks"))
        .where("blocks > 2")
    )

    n_blocks = col("blocks")
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    other_blocks = array_remove(sequence(lit(0), n_blocks - 1), block_id)
    tiles = transform(
        other_blocks,
        lambda other: least(block_id, other) * n_blocks + greatest(block_id, other),
    )
    tiled = lookup_join(bucketed, skewed, bucket_cols).withColumn(
        "tile", explode(coalesce(tiles, array(lit(0))))
    )

    n_rows = fingerprints.count() * len(ring.probes())
    shard = pmod(
        xxhash64(*bucket_cols, "tile"),
        max(shuffle_partitions(tiled.sparkSession), n_rows // _SHARD_ROWS),
    )

    def find_links(shard_table: pa.Table) -> pa.Table:
        return _link_shard(ring, shard_table)

    return (
        tiled.drop("blocks")
        .groupBy(shard.alias("shard"))
        .applyInArrow(find_links, "node bigint, parent bigint")
    )


def _signed_literal(mask: int) -> Column:
    return lit(mask - 2**64 * (mask >> 63)).cast("bigint")


def _link_shard(ring: Ring, table: pa.Table) -> pa.Table:
    """Link near-duplicate fingerprints by comparing all pairs of rows within each tile.

    Vectorized across tiles: each iteration compares every row with the one ``offset`` rows after it.
    """
    probe, key, tile, fingerprints = (
        table[name].to_numpy() for name in ("probe", "key", "tile", "fingerprint")
    )
    order = np.lexsort((tile, probe, key))
    group_ids = np.append(
        np.cumsum(mark_run_starts(key[order], probe[order], tile[order])), 0
    )
    fingerprints = fingerprints[order].view(np.uint64)
    starts = np.array([start for start, _ in ring.probes()])[probe[order]]
    chains = [
        (
            np.array(
                [ring.chain(start, length) for start in range(ring.segments)], np.uint64
            ),
            ring.budget(length),
        )
        for length in range(2, ring.segments)
    ]
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    parent = np.arange(len(nodes))
    active_idx = np.arange(len(fingerprints))
    offset = 1
    while len(
        active_idx := active_idx[
            group_ids[active_idx] == group_ids[active_idx + offset]
        ]
    ):
        left = active_idx
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for masks, budget in chains:
            is_viable = np.bitwise_count(diff_bits & masks[starts[left]]) <= budget
            left = left[is_viable]
            diff_bits = diff_bits[is_viable]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        _union(parent, node_idx[left], node_idx[left + offset])
        offset += 1
    parent = _find_roots(parent, np.arange(len(nodes)))
    has_parent = parent != np.arange(len(nodes))
    nodes = nodes.view(np.int64)
    return pa.table({"node": nodes[has_parent], "parent": nodes[parent[has_parent]]})


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while not np.array_equal(ancestors := parent[roots], roots):
        roots = parent[nodes] = ancestors
    return roots


def _union(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
