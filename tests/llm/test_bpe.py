import struct
from array import array
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from balcao.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_dir

TOKENIZER_PATH = bpe.get_tokenizer_path(queries.BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def get_reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def pairs() -> bpe.BytePairEncoder:
    return bpe.BytePairEncoder(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))


def test_append_matches_reference_at_arbitrary_chunk_boundaries(pairs):
    rng = Random(0)
    fragments = [
        *" \n\t\r\x85\xa0\u2003\u3000\x1c'.!1é漢😀",
        "  ",
        " the",
        "ing",
        "'s",
        "'ll",
        "re",
        "2024",
    ]
    fragments.append("<|endoftext|>")
    for _ in range(3_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 30)))
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randint(1, 8)))
        ids = array("i")
        for start, end in zip([0, *boundaries], [*boundaries, len(text)]):
            pairs.append(ids, array("i", pairs.encode(text[start:end])))
        assert ids.tolist() == get_reference_token_ids(text), (text, boundaries)


def test_boundary_reencoding_stays_local_for_text_without_spaces(pairs, monkeypatch):
    rng = Random(0)
    reencoded_lengths = []
    original_encode = pairs.encode
    text = "".join(
        "".join(rng.choices("漢字仮名交じり文", k=30)) + "。\n" for _ in range(1_000)
    )
    monkeypatch.setattr(
        pairs,
        "encode",
        lambda part: reencoded_lengths.append(len(part)) or original_encode(part),
    )
    (chunks,), ids = bpe.split_content_chunks(pa.array([text])), array("i")
    for chunk in chunks:
        pairs.append(ids, array("i", original_encode(chunk)))
    assert (
        ids.tolist() == get_reference_token_ids(text)
        and len(chunks) > 50
        and sum(reencoded_lengths) < len(text)
    )


def test_encoding_matches_reference_for_every_vocabulary_token(pairs):
    texts = [token.decode(errors="replace") for token in pairs.tokens]
    assert [pairs.encode(text) for text in texts] == [
        get_reference_token_ids(text) for text in texts
    ]


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(1, 2_000)
    texts = [passage, "", f"something else first {passage} and after"]
    standalone_chunks, _, embedded_chunks = chunks_per_text = list(
        bpe.split_content_chunks(pa.array(texts))
    )
    assert ["".join(chunks) for chunks in chunks_per_text] == texts
    assert len(standalone_chunks) > 10 and set(standalone_chunks[2:-1]) <= set(
        embedded_chunks
    )


def test_caches_only_repeated_chunks_within_byte_limit(spark):
    passage = generate_text(1, 2_000)
    vocabulary = bpe.broadcast_vocabulary(spark, TOKENIZER_PATH)
    texts = documents(
        spark, [(1, passage), (2, passage), (3, generate_text(2, 2_000))]
    ).select("text")
    (chunks,) = bpe.split_content_chunks(pa.array([passage]))
    assert bpe.encode_frequent_chunks(
        texts, vocabulary, bpe.CHUNK_BYTES, 2**20
    ).count() == len(chunks)
    capped_chunks = bpe.encode_frequent_chunks(
        texts, vocabulary, bpe.CHUNK_BYTES, 4_000
    ).collect()
    assert (
        0
        < sum(
            len(REFERENCE_TOKENIZER.decode(array("i", row.ids).tolist()).encode())
            for row in capped_chunks
        )
        <= 4_000
    )


@pytest.mark.parametrize("chunk_bytes, shared_bytes", [(512, 2**24), (8, 2_000)])
def test_edge_case_rows_match_reference_and_round_trip(
    spark, chunk_bytes, shared_bytes
):
    rows = [(n, f"{generate_text(n, 30)} {generate_text(0, 300)}") for n in range(1, 9)]
    rows += [
        (10, generate_text(1, 50_000)),
        (11, "漢字" * 60_000),
        (12, " " * 150_000 + "x"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = documents(spark, rows, "ids", "_record")
    encoded = bpe.encode(
        docs, TOKENIZER_PATH, chunk_bytes=chunk_bytes, shared_bytes=shared_bytes
    )
    actual = bpe.decode(encoded, TOKENIZER_PATH).collect()
    assert [(row.ids, row.decoded) for row in actual] == [
        (get_reference_token_ids(text), text or "") for _, text in rows
    ]
    assert actual[0]["_record"] == {"_record": 1}


def test_decoding_invalid_ids_matches_reference(spark):
    partial_char_ids = get_reference_token_ids("😀")[:1]
    df = spark.createDataFrame(
        [(None,), ([],), (partial_char_ids,), ([64, None, -1, 99_999, 65],)],
        "ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(df, TOKENIZER_PATH).collect()] == [
        "",
        "",
        REFERENCE_TOKENIZER.decode(partial_char_ids),
        "ab",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), bpe.get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), TOKENIZER_PATH), TOKENIZER_PATH
        ).collect()
        == []
    )


def test_round_trip_query_matches_reference(spark):
    expected = []
    for doc in read_sample_rows("documents", "sf0.001"):
        ids = get_reference_token_ids(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(packed).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert sorted(
        queries.bpe_round_trip(spark, get_sample_dir("sf0.001")).collect()
    ) == sorted(expected)
