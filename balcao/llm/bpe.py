"""Byte-level BPE encoding and decoding, with caching of chunks that repeat across documents.

Texts are split by content-defined chunking with a rolling hash, so a passage gets the same boundaries regardless of
its position. Each chunk is encoded independently, then the tokens around each boundary are re-encoded until they are
consistent with both chunks.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, log2, pmod, xxhash64
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from balcao.functions.text import WHITESPACE
from balcao.llm.arrays import rolling_hashes
from balcao.llm.tables import stored
from balcao.llm.tasks import (
    flatten_bytes,
    map_batches,
    prepare_workers,
    to_valid_text,
    with_computed_columns,
)

CHUNK_BYTES = 512

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN always splits where whitespace follows non-whitespace, so the two sides tokenize independently.
_WORD_END_PATTERN = re.compile(r"\S[ \t-\r]")
_WHITESPACE_BYTES = tuple(character.encode() for character in WHITESPACE)

_HASH_WIDTH = 16
_HASH_BATCH_BYTES = 2**18
_MAX_CACHED_TOKENS = 2**22
_MAX_CACHED_CHUNK_LENGTH = 16 * CHUNK_BYTES
# tiktoken's backtracking regex engine overflows its stack on matches of about a million characters.
_MAX_MATCH_LENGTH = 100_000


def get_tokenizer_path(name: str) -> str:
    """Return the path of the named file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BytePairEncoder:
    """A byte-level BPE encoder that loads a ``tokenizers`` JSON definition and matches that library's output."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        regular_tokens = {
            token: token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in regular_tokens.items()
        }
        id_to_token = {
            token_id: token
            for token, token_id in [
                *ranks.items(),
                *((t.encode(), i) for t, i in special_tokens.items()),
            ]
        }

        self.tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self._definition = tokenizer_json
        self._merger = tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._starts_space = [token[:1].isspace() for token in self.tokens]

    def encode(self, text: str) -> list[int]:
        """Encode a text without chunking. Special token strings in the text are encoded as special tokens."""
        if len(text) > _MAX_MATCH_LENGTH:
            return self._library_tokenizer.encode(text, add_special_tokens=False).ids
        return self._merger.encode(text, allowed_special="all", disallowed_special=())

    def append(self, ids: array, chunk_ids: array) -> None:
        """Append ``chunk_ids`` to ``ids`` in place and re-encode the tokens around the chunk boundary.

        The re-encoded span grows by one word on each side until its first and last tokens are unchanged. It always
        starts and ends at a word boundary, which no token crosses, so the result is identical to encoding the whole
        text.
        """
        boundary = len(ids)
        ids.extend(chunk_ids)
        start = stop = boundary
        while boundary:
            start = next(
                (i for i in range(start - 1, 0, -1) if self._splits(ids, i)), 0
            )
            stop = next(
                (i for i in range(stop + 1, len(ids)) if self._splits(ids, i)), len(ids)
            )
            reencoded = self.encode(self._spell(ids[start:stop]).decode())
            if (start == 0 or reencoded[0] == ids[start]) and (
                stop == len(ids) or reencoded[-1] == ids[stop - 1]
            ):
                ids[start:stop] = array("i", reencoded)
                return

    @cached_property
    def _library_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _splits(self, ids: array, index: int) -> bool:
        """Return whether a word ends just before ``ids[index]``. A whitespace character is at most three bytes."""
        return self._starts_space[ids[index]] and not self._spell(
            ids[max(0, index - 3) : index]
        ).endswith(_WHITESPACE_BYTES)

    def _spell(self, ids: array) -> bytes:
        return b"".join([self.tokens[token_id] for token_id in ids])


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError("The tokenizer is not byte-level BPE.")
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            re.search(r"\s", token["content"]),
        ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if any(unsupported_options) or merged_ids != sorted(set(merged_ids)):
        raise ValueError(
            "The tokenizer must leave the text as it is and number its tokens in the order of the merges."
        )


def broadcast_vocabulary(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], BytePairEncoder]:
    """Broadcast a tokenizer file and return an encoder factory, which should be called once per task.

    Python workers are reused across tasks, so an encoder cached on the worker would hold memory in all later stages.
    """
    prepare_workers(spark)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _check_supported(json.loads(tokenizer_json))
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    return lambda: BytePairEncoder(tokenizer_bc.value)


def split_content_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[str]]:
    """Split each text into content-defined chunks averaging about ``chunk_bytes`` bytes.

    Boundaries never split a character. Every chunk except the last contains a word end, so re-encoding a boundary
    looks back at most a chunk or two.
    """
    data, offsets = flatten_bytes(texts)
    cut_points = [np.zeros(0, np.int64)]
    for start in range(0, len(data), _HASH_BATCH_BYTES):
        hashes = rolling_hashes(
            data[start : start + _HASH_BATCH_BYTES + _HASH_WIDTH - 1], _HASH_WIDTH
        )
        candidates = np.flatnonzero(hashes <= (2**32 - 1) // chunk_bytes) + start
        # Require a minimum gap, or periodic text would be split at every repetition.
        cut_points.append(
            candidates[
                (data[candidates] & 0xC0 != 0x80)
                & (np.diff(candidates, prepend=-chunk_bytes) > chunk_bytes // 16)
            ]
        )
    cut_points = np.concatenate(cut_points)
    content = data.tobytes()
    bounds = np.searchsorted(cut_points, offsets).tolist()
    cut_points = cut_points.tolist()
    for text_start, text_end, low, high in zip(
        offsets.tolist(), offsets[1:].tolist(), bounds, bounds[1:]
    ):
        chunks, pending = [], []
        for start, end in zip(
            [text_start, *cut_points[low:high]], [*cut_points[low:high], text_end]
        ):
            pending.append(content[start:end].decode())
            if end == text_end or _WORD_END_PATTERN.search(pending[-1]):
                chunks.append("".join(pending))
                pending.clear()
        yield chunks


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    shared_bytes: int = 2**24,
) -> DataFrame:
    """Add an ``ids`` column of token ids, without truncating, padding or inserting special tokens.

    Null text gives an empty array. Every row is encoded, including duplicates, and empty input gives empty output.
    An existing ``ids`` column is replaced.

    The most frequent chunks in the corpus, up to ``shared_bytes`` in total, are encoded once and broadcast. Other
    chunks are encoded on demand and cached per task. Caching only affects performance: the ids match those of the
    ``tokenizers`` library. ``docs`` is scanned three times.
    """
    load_encoder = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    chunks_df = encode_frequent_chunks(
        docs.select(to_valid_text(text_col).alias("text")),
        load_encoder,
        chunk_bytes,
        shared_bytes,
    )
    chunks_bc = docs.sparkSession.sparkContext.broadcast(
        dict(zip(*chunks_df.toArrow().to_pydict().values()))
    )
    encode_fn = partial(_encode_batches, load_encoder, chunks_bc, chunk_bytes)
    return with_computed_columns(
        docs, encode_fn, to_valid_text(text_col), "ids array<int>"
    )


def encode_frequent_chunks(
    texts_df: DataFrame,
    load_encoder: Callable[[], BytePairEncoder],
    chunk_bytes: int,
    shared_bytes: int,
) -> DataFrame:
    """Return the ``digest`` and packed ``ids`` of the most frequent chunks, up to ``shared_bytes`` in total."""

    def hash_chunks(batch: pa.RecordBatch) -> list[tuple[bytes, bytes]]:
        chunks = (
            chunk.encode()
            for text_chunks in split_content_chunks(batch["text"], chunk_bytes)
            for chunk in text_chunks
            if chunk
        )
        return [(xxh3_128_digest(chunk), chunk) for chunk in chunks]

    def compute_chunk_sizes(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = [
            (digest, len(digest) + len(chunk)) for digest, chunk in hash_chunks(batch)
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(sizes, pa.struct({"digest": "binary", "size": "int64"}))
        )

    def filter_chunks(digests_bc: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
        matches = [
            (digest, chunk)
            for digest, chunk in dict(hash_chunks(batch)).items()
            if digest in digests_bc.value
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct({"digest": "binary", "chunk": "string"}))
        )

    def encode_chunks(batches: Iterator[pa.Array]) -> Iterator[dict[str, pa.Array]]:
        encoder = load_encoder()
        for chunks in batches:
            packed_ids = [
                array("i", encoder.encode(chunk)).tobytes()
                for chunk in chunks.to_pylist()
            ]
            yield {"ids": pa.array(packed_ids, pa.binary())}

    sizes_df = texts_df.mapInArrow(
        partial(map_batches, compute_chunk_sizes), "digest binary, size bigint"
    )
    counts_df = sizes_df.groupBy("digest", "size").count()
    # Bucket the priorities so the cutoff can be computed from a histogram of at most 64 * 256 rows.
    priority = floor(log2("count")) * 256 + pmod(xxhash64("digest"), 256)
    candidates_df = stored(
        counts_df.where(f"count > 1 AND size <= {_MAX_CACHED_CHUNK_LENGTH}").withColumn(
            "priority", priority
        )
    )
    histogram = sorted(
        candidates_df.groupBy("priority").sum("size").collect(), reverse=True
    )
    within_budget = np.cumsum([size for _, size in histogram]) <= shared_bytes
    min_priority = min(
        (level for (level, _), fits in zip(histogram, within_budget) if fits),
        default=64 * 256,
    )
    selected_digests = (
        candidates_df.where(col("priority") >= min_priority)
        .select("digest")
        .toArrow()["digest"]
    )
    digests_bc = texts_df.sparkSession.sparkContext.broadcast(
        frozenset(selected_digests.to_pylist())
    )

    chunks_df = texts_df.mapInArrow(
        partial(map_batches, partial(filter_chunks, digests_bc)),
        "digest binary, chunk string",
    ).distinct()
    return with_computed_columns(
        chunks_df, encode_chunks, col("chunk"), "ids binary"
    ).drop("chunk")


def _encode_batches(
    load_encoder: Callable[[], BytePairEncoder],
    chunks_bc: Broadcast,
    chunk_bytes: int,
    batches: Iterator[pa.Array],
) -> Iterator[dict[str, pa.Array]]:
    encoder = load_encoder()
    shared_cache = chunks_bc.value
    local_cache: dict[bytes, array] = {}
    cache_size = 0
    for texts in batches:
        if cache_size > _MAX_CACHED_TOKENS:
            local_cache, cache_size = {}, 0
        values, offsets = array("i"), [0]
        for chunks in split_content_chunks(texts, chunk_bytes):
            ids = array("i")
            for chunk in chunks:
                digest = xxh3_128_digest(chunk)
                if digest not in local_cache:
                    local_cache[digest] = array(
                        "i", shared_cache.get(digest) or encoder.encode(chunk)
                    )
                    cache_size += len(local_cache[digest]) + len(digest)
                encoder.append(ids, local_cache[digest])
            values.extend(ids)
            offsets.append(len(values))
        yield {"ids": pa.ListArray.from_arrays(offsets, np.array(values, np.int32))}


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` text column.

    A null array gives an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. All rows are preserved, and an existing ``decoded`` column is replaced.
    """
    token_bytes = BytePairEncoder(
        Path(tokenizer_path).read_text(encoding="utf-8")
    ).tokens
    tokens_bc = df.sparkSession.sparkContext.broadcast(
        pa.array([*token_bytes, b""], pa.binary())
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[dict[str, pa.Array]]:
        tokens = tokens_bc.value
        unknown_id = len(tokens) - 1
        for id_lists in batches:
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            data, token_offsets = flatten_bytes(
                tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
            )
            text_offsets = token_offsets[
                np.append(
                    0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
                )
            ]
            texts = [
                data[start:end].tobytes().decode(errors="replace")
                for start, end in zip(text_offsets, text_offsets[1:])
            ]
            yield {"decoded": pa.array(texts, pa.string())}

    return with_computed_columns(df, decode_batches, col(ids_col), "decoded string")
