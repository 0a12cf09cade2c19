import numpy as np
import pytest
from pyspark.sql.functions import lit

from balcao.llm import queries
from balcao.llm.graph import Graph, GraphSettings
from balcao.llm.neighbours import build_index, search_index
from tests.llm.corpora import read_sample_rows
from tests.support import get_sample_dir

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    results = []
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        candidates = [
            (vec_id, np.array(vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        nearest = sorted(
            (np.sqrt(np.square(vector - query).sum()), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return results


def unit_vectors(rng: np.random.Generator) -> np.ndarray:
    vectors = rng.normal(size=(3_000, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def one_crowd(rng: np.random.Generator) -> np.ndarray:
    vectors = unit_vectors(rng)
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    return vectors


def distant_clusters(rng: np.random.Generator) -> np.ndarray:
    return 1e30 * (
        1_000
        + rng.normal(size=(30, 64))[rng.integers(30, size=3_000)]
        + 0.1 * unit_vectors(rng)
    )


@pytest.mark.parametrize("make", [unit_vectors, one_crowd, distant_clusters])
def test_recall_within_a_shard(make):
    vectors = make(np.random.default_rng(0))
    beams = Graph.build(vectors[200:], GraphSettings()).search(vectors[:200], beam=64)
    ground_truth = [
        np.argsort(np.square(vectors[200:] - query).sum(axis=1))[:10]
        for query in vectors[:200]
    ]
    assert (
        np.mean(
            [np.isin(expected, beam) for expected, beam in zip(ground_truth, beams)]
        )
        > 0.93
    )


def test_pruning_keeps_adjacent_nodes_and_higher_alpha_increases_degree():
    collinear_points = np.arange(200.0)[:, None]
    strict, relaxed = (
        Graph.build(collinear_points, GraphSettings(alpha=alpha)).edges
        for alpha in (1.0, 1.5)
    )
    mean_degrees = [
        (edges != np.arange(200)[:, None]).sum(axis=1).mean()
        for edges in (strict, relaxed)
    ]
    assert mean_degrees[0] < 6 < mean_degrees[1]
    assert all({node - 1, node + 1} <= set(strict[node]) for node in range(1, 199))


def test_edge_cases_match_brute_force(spark, either_scale):
    valid_vectors = {n: [float(n % 5), float(n % 3) + 1] for n in range(60)} | {
        n: [7.0, 7.0] for n in range(60, 100)
    }
    valid_vectors |= {100: [1.0], 101: [3.0], 102: [1.0, 2.0, 3.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 200),
        (3, valid_vectors[3]),
        (4, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {name: lit("x") for name in ("id", "shard", "score")}
    )
    neighbours_df = search_index(
        build_index(vectors_df, shard_rows=30), vectors_df, block_rows=40
    )
    assert sorted(neighbours_df.collect()) == brute_force_knn(
        valid_vectors, valid_vectors
    )


def test_empty_inputs(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], VECTOR_SCHEMA)
    assert search_index(build_index(empty_df), single_row_df).collect() == []
    assert search_index(build_index(single_row_df), empty_df).collect() == []


def test_query_has_high_recall_and_exact_scores(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows("embeddings", "sf0.1")
    }
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
    }
    actual = queries.nearest_neighbours(spark, get_sample_dir("sf0.1"))
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = set(actual.drop("rank").collect())
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
