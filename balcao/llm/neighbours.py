"""Sharded approximate nearest neighbour search by Euclidean distance, with one robust-pruned graph per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from balcao.llm.arrays import expand_counts, mark_run_starts
from balcao.llm.graph import Graph, GraphSettings
from balcao.llm.tables import stored
from balcao.llm.tasks import prepare_workers
from balcao.operators.joins import lookup_join

_INDEX_SCHEMA = (
    "dimensions int, shard bigint, shards bigint, "
    "node bigint, ids array<bigint>, vector array<double>, edges array<int>"
)
_MAX_SCORED_VALUES = 2**21


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 4_096,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build and materialise an index with one row per graph node: its shard, vector, matching ``ids`` and ``edges``.

    Every valid vector is indexed. Rows are hash-partitioned by integer id into shards of about ``shard_rows``, so
    dense clusters cannot cause skew. Duplicate vectors within a shard share a node. Rows are dropped if the id is
    null or the vector is null, empty, all zeros or contains a null or non-finite value. Duplicate ids keep their
    smallest vector. Vectors of different dimensions go to separate shards. Other columns are ignored.
    """
    prepare_workers(vectors.sparkSession)

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        unique_vectors, node_idx = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        ids = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(np.bincount(node_idx))),
            rows["id"].to_numpy()[np.argsort(node_idx, kind="stable")],
        )
        edges = Graph.build(unique_vectors, settings).edges.astype(np.int32)
        shard_columns = {
            name: rows[name][: len(unique_vectors)]
            for name in ("dimensions", "shard", "shards")
        }
        node_columns = {
            "node": np.arange(len(ids)),
            "ids": ids,
            "vector": _to_list_array(unique_vectors),
            "edges": _to_list_array(edges),
        }
        return pa.table(shard_columns | node_columns)

    sharded = _partition_vectors(
        vectors, id_col, vector_col, shard_rows
    ).withColumnsRenamed({"part": "shard", "parts": "shards"})
    return stored(
        sharded.groupBy("dimensions", "shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 64,
    exclude_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are replicated to every shard in blocks of about ``block_rows``. Each task reranks its beam by exact
    float64 distance and emits only the top ``k`` per query. Ties go to the smaller id. Queries are validated as in
    :func:`build_index` and only match vectors of the same dimension. An empty index or query set returns no rows.
    """
    prepare_workers(index.sparkSession)
    query_blocks = stored(_partition_vectors(queries, id_col, vector_col, block_rows))
    shard_queries = lookup_join(
        query_blocks,
        index.select("dimensions", "shards").distinct(),
        ["dimensions"],
        "inner",
    )
    shard_queries = shard_queries.withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    nodes = lookup_join(
        index,
        query_blocks.select("dimensions", "parts").distinct(),
        ["dimensions"],
        "inner",
    )
    nodes = nodes.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))

    def search_cogroup(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        ]
        if len(shard) and len(query_block):
            results += _search_shard(
                shard.sort_by("node"), query_block, k, max(beam, k + 1), exclude_own_id
            )
        return pa.concat_tables(results)

    group_keys = ["dimensions", "shard", "part"]
    candidates = nodes.groupBy(*group_keys).cogroup(shard_queries.groupBy(*group_keys))
    candidates = candidates.applyInArrow(
        search_cogroup, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, rows_per_partition: int
) -> DataFrame:
    """Deduplicate valid vectors by id and assign each a hash partition ``part`` of ``parts`` per ``dimensions``."""
    df = df.select(
        col(id_col).cast("bigint"), col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    ids = df.select("id", size("vector").alias("dimensions")).distinct()
    partition_counts = ids.groupBy("dimensions").agg(
        ceil(count("*") / rows_per_partition).alias("parts")
    )
    df = (
        df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )
    return lookup_join(df, partition_counts, ["dimensions"]).withColumn(
        "part", pmod(xxhash64("id"), col("parts"))
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam: int, exclude_own_id: bool
) -> list[pa.Table]:
    vectors = _to_matrix(shard["vector"])
    ids = shard["ids"].combine_chunks()
    graph = Graph(vectors, _to_matrix(shard["edges"]).astype(np.int64))
    flat_ids = ids.flatten().to_numpy()
    id_counts = ids.value_lengths().to_numpy()
    id_starts = np.cumsum(id_counts) - id_counts
    batch_size = _MAX_SCORED_VALUES // (beam * max(vectors.shape[1], k)) + 1
    results = []
    for start in range(0, len(query_block), batch_size):
        batch = query_block.slice(start, batch_size)
        queries = _to_matrix(batch["vector"])
        query_ids = batch["id"].to_numpy()
        nodes = graph.search(queries, beam)
        scores = np.sqrt(
            np.square(vectors[nodes] - queries[:, None]).sum(axis=2)
        ).ravel()
        # A node's ids are sorted and equidistant, so the first k + 1 suffice even if the query's own id is excluded.
        candidate_idx, id_offsets = expand_counts(
            np.minimum(id_counts[nodes.ravel()], k + 1)
        )
        query_id = query_ids[candidate_idx // nodes.shape[1]]
        score = scores[candidate_idx]
        vec_id = flat_ids[id_starts[nodes.ravel()[candidate_idx]] + id_offsets]
        order = np.lexsort((vec_id, score, query_id))
        if exclude_own_id:
            order = order[query_id[order] != vec_id[order]]
        positions = np.arange(len(order))
        top_k = order[
            positions
            - np.maximum.accumulate(positions * mark_run_starts(query_id[order]))
            < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_id[top_k],
                    "vec_id": vec_id[top_k],
                    "score": score[top_k],
                }
            )
        )
    return results


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
