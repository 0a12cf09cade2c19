import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from balcao.llm import queries
from balcao.llm.simhash import (
    Ring,
    drop_near_duplicates,
    find_fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_dir


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return component_by_node


def find_pairs_within_hamming_distance(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 3)
    )
    member_ids = {
        fingerprint: [
            candidate_id
            for candidate_id, candidate in doc_fingerprints
            if candidate in groups[fingerprint] and candidate_id is not None
        ]
        for fingerprint in fingerprints
    }
    return [
        (doc_id, fingerprint, min(member_ids[fingerprint], default=None))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_difference_within_hamming_distance_has_viable_chain(distance):
    ring = Ring(distance)
    chains = [
        [
            (exact_match_mask, 0),
            *(
                (ring.chain(start, length), ring.budget(length))
                for length in range(1, ring.segments + 1)
            ),
        ]
        for start, exact_match_mask in ring.probes()
    ]
    for bits in combinations(range(64), distance):
        difference = sum(1 << bit for bit in bits)
        assert any(
            all((difference & mask).bit_count() <= max_bits for mask, max_bits in chain)
            for chain in chains
        )


@pytest.mark.parametrize("distance, block_rows", [(3, 1024), (3, 8), (6, 16)])
def test_connected_components_of_dense_clusters_match_brute_force(
    spark, distance, block_rows
):
    rng = Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2)))
        for _ in range(600)
    ]
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = find_fingerprint_links(fingerprints_df, distance, block_rows).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def make_edge_case_corpus() -> list[tuple]:
    base_text = generate_text(1, 400)
    near_duplicates = [
        (n, f"{base_text} {generate_text(n, n % 7)}") for n in range(10, 40)
    ]
    return [
        *near_duplicates,
        (5, base_text.upper()),
        (6, generate_text(2, 50_000)),
        (7, "two words"),
        (8, "TWO\n words"),
        *EDGE_CASE_DOCUMENTS,
    ]


def test_edge_cases_match_brute_force(spark, either_scale):
    groups = near_duplicate_groups(
        documents(spark, make_edge_case_corpus(), "fingerprint", "member")
    ).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in groups
    ]
    assert Counter(unsigned_rows) == Counter(
        brute_force_near_duplicates(make_edge_case_corpus())
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = documents(spark, make_edge_case_corpus(), "_key", "_row", "first")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    canonical_ids = {
        canonical_id
        for _, _, canonical_id in brute_force_near_duplicates(make_edge_case_corpus())
    }
    # The two texts with doc_id 9007 belong to different groups.
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*canonical_ids, 9007]
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = brute_force_near_duplicates(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_sample_rows("documents", "sf0.001")
        ]
    )
    actual = sorted(queries.simhash_groups(spark, get_sample_dir("sf0.001")).collect())
    assert actual == sorted(
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    )
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in actual)
