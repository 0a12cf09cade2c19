import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from balcao.llm import queries
from balcao.llm.arrays import rolling_hashes
from balcao.llm.prefix_free import Parsing
from balcao.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_dir


def brute_force_substring_dedup(rows: list[tuple], length: int) -> Counter:
    """Count the (id, removed spans, remaining bytes) result of each row, using an index of all ``length``-byte substrings."""
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    results = Counter()
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[
            doc_id,
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def collect_dedup_results(deduped_df) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in deduped_df.collect()
    )


@pytest.mark.parametrize("width", [1, 2, 3, 7, 16, 21])
def test_rolling_hash_depends_only_on_its_window(width):
    data = np.random.default_rng(0).integers(0, 256, 200).astype(np.uint8)
    expected = [
        rolling_hashes(data[start : start + width], width)[0]
        for start in range(len(data) - width + 1)
    ]
    assert rolling_hashes(data, width).tolist() == expected


@pytest.mark.parametrize("depth", [1, 2, 9, 50])
def test_dictionary_and_parse_yield_suffix_order(depth):
    rng = Random(depth)
    parsing = Parsing.for_depth(depth)
    passages = [bytes(rng.choices(b"\x00ab", k=rng.randint(5, 90))) for _ in range(8)]
    text = b"".join(rng.choices(passages, k=60))
    data = np.frombuffer(text, np.uint8)
    triggers, lead, trail = parsing.phrases(data, np.array([len(data)]))
    entries = np.zeros(len(triggers), parsing.entry)
    entries["lead"], entries["trail"], entries["context"] = (
        lead,
        trail,
        parsing.contexts(data, triggers),
    )
    parsing.trim(entries)

    entry_indices, trigger_offsets, differs_from_previous = parsing.corpus_order(
        entries
    )
    starts = triggers[entry_indices] - trigger_offsets
    assert sorted(starts) == list(range(len(text) - depth + 1))
    substrings = [text[start : start + depth] for start in starts]
    assert differs_from_previous.tolist() == [
        a != b for a, b in zip(substrings, [None, *substrings])
    ]
    assert differs_from_previous.sum() == len(set(substrings))
    by_trigger = {}
    for substring, trigger in zip(substrings, triggers[entry_indices]):
        by_trigger.setdefault(text[trigger : trigger + parsing.width], []).append(
            substring
        )
    assert all(group == sorted(group) for group in by_trigger.values())


def test_removal_requires_50_byte_match_in_single_earlier_document(spark):
    letters = "".join(Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=120))
    rows = [
        (1, letters[:60]),
        (2, letters[60:]),
        (3, f"<{letters[:49]}>"),
        (4, f"<{letters[:50]}>"),
    ]
    rows += [(5, letters[30:90]), (0, "x" * 200)]
    deduped_texts = {
        row.doc_id: row.kept_text
        for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert deduped_texts == {**dict(rows), 4: ">"}


@pytest.mark.parametrize("length, shard_phrases", [(50, 250_000), (50, 40), (7, 400)])
def test_edge_cases_match_brute_force(spark, length, shard_phrases):
    rng = Random(length)
    passages = [generate_text(seed, seed + 3) for seed in range(20)]
    rows = [
        (
            n,
            " ".join(
                [*rng.choices(passages, k=3), generate_text(100 + n, 4), passages[5]]
            ),
        )
        for n in range(-5, 120)
    ]
    rows += [
        (200, "ab" * 3000),
        (201, "b" + "ab" * 900 + "!"),
        (202, "\x00" * 80),
        (203, "\x00" * 70 + "a"),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduped_df = remove_repeats(
        documents(spark, rows, "_key", "_spans", "kept_bytes"),
        length,
        shard_phrases=shard_phrases,
    )
    assert collect_dedup_results(deduped_df) == brute_force_substring_dedup(
        rows, length
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "_key",
        "_spans",
        "kept_bytes",
        "removed_spans",
        "kept_text",
    ]


def test_long_texts_are_searched_without_truncation(spark, large_scale_plans):
    long_text = generate_text(1, 90_000)
    rows = [
        (1, long_text),
        (2, "start " + long_text[1000:] + " end"),
        (3, long_text[-60:]),
    ]
    assert collect_dedup_results(
        remove_repeats(documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 50)


def test_partially_removed_multibyte_character_is_dropped_from_text(spark):
    row = (
        remove_repeats(documents(spark, [(1, "x" * 50 + "é"), (2, "x" * 50 + "è!")]))
        .where("doc_id = 2")
        .first()
    )
    assert (bytes(row.kept_bytes), row.kept_text) == (b"\xa8!", "!")


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    docs = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows("documents", "sf0.001")
    }
    expected = [
        (
            doc_id,
            len(docs[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_substring_dedup(
            list(docs.items()), 50
        )
    ]
    assert sorted(
        queries.repeated_passages(spark, get_sample_dir("sf0.001")).collect()
    ) == sorted(expected)
