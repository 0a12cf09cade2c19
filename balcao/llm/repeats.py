"""Suffix-array deduplication: remove from each document the passages that occur in an earlier document."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    octet_length,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from balcao.llm.arrays import reduce_over_runs, row_hashes, mark_run_starts
from balcao.llm.prefix_free import Parsing
from balcao.llm.tables import stored
from balcao.llm.tasks import (
    flatten_bytes,
    prepare_workers,
    to_valid_text,
    unique_column_name,
    with_computed_columns,
)
from balcao.operators.frames import union_by_name
from balcao.operators.joins import lookup_join
from balcao.session import shuffle_partitions

_SLICE_BYTES = 2**18
_BUFFER_BYTES = 2**25
_SORT_BATCH_SIZE = 2**14
# Shards are hash-partitioned across tasks, so each task needs several to balance the load.
_SHARDS_PER_TASK = 3
_PAYLOAD_SCHEMA = "shard bigint, settled boolean, size int, parcel binary"
_SPAN_SCHEMA = "doc_id bigint, variant bigint, start int, end int"


@dataclass(frozen=True)
class _TriggerPass:
    """One of ``count`` passes over equal subsets of the triggers. Its phrases are partitioned into ``shards``."""

    number: int
    count: int
    shards: int
    hot_triggers: Broadcast


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_phrases: int = 250_000,
    n_passes: int = 2,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Matching runs against the original input, so the first document to contain a passage keeps all its copies. Adds

    * ``removed_spans``: the maximal removed spans, as ``start`` and ``end`` offsets into the UTF-8 bytes;
    * ``kept_bytes``: the remaining bytes;
    * ``kept_text``: the remaining bytes as text, dropping any characters split by a span boundary.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Ids must be integers. Empty input yields empty output, and existing columns
    with these three names are overwritten.

    Suffixes are sorted by :mod:`balcao.llm.prefix_free`, in shards of about ``shard_phrases`` phrases. Hashes only
    group candidates; matches are verified byte for byte, so the result is exact. The phrases are about twice the size
    of the text. They are shuffled in ``n_passes`` passes, each of which rereads ``docs`` and frees its shuffle files.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    keyed = _with_text_key(docs, key_col, id_col, text_col)
    texts = keyed.where(col(id_col).isNotNull()).select(
        f"{key_col}.*", to_valid_text(text_col).alias("text")
    )
    spans = _find_repeated_spans(
        texts, Parsing.for_depth(min_bytes), shard_phrases, n_passes
    )
    by_text = spans.groupBy(struct("doc_id", "variant").alias(key_col))
    by_text = by_text.agg(
        collect_set(shiftleft(col("start").cast("bigint"), 32) + col("end")).alias(
            spans_col
        )
    )
    deduplicated = with_computed_columns(
        lookup_join(keyed, by_text, [key_col]),
        partial(map, _remove_spans),
        struct(to_valid_text(text_col).alias("text"), col(spans_col).alias("spans")),
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary, kept_text string",
    )
    return deduplicated.drop(key_col, spans_col)


def _with_text_key(
    docs: DataFrame, key_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Add ``key_col``, a struct of id and variant. The variant hash is computed only for the rare duplicate ids."""
    count_col = unique_column_name(docs, "rows")
    docs = docs.withColumn(key_col, col(id_col).cast("bigint"))
    duplicate_ids = (
        docs.groupBy(key_col)
        .agg(F.count("*").alias(count_col))
        .where(col(count_col) > 1)
    )
    variant = when(col(count_col).isNull(), 0).otherwise(
        xxhash64(to_valid_text(text_col))
    )
    keyed = lookup_join(docs, duplicate_ids, [key_col], null_safe=True)
    return keyed.withColumn(
        key_col, struct(col(key_col).alias("doc_id"), variant.alias("variant"))
    ).drop(count_col)


def _find_repeated_spans(
    texts: DataFrame, parsing: Parsing, shard_phrases: int, n_passes: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover the bytes to remove."""
    spark = texts.sparkSession
    prepare_workers(spark)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_phrases = 2 * total_bytes // (parsing.reach + 2)
    n_shards = max(
        _SHARDS_PER_TASK * shuffle_partitions(spark),
        n_phrases // (shard_phrases * n_passes),
    )

    # A trigger is hot if it would fill half a shard, so there are at most about twice as many hot triggers as shards.
    count_triggers = partial(
        _find_frequent_triggers, parsing, 1 / (4 * n_shards * n_passes)
    )
    counts = texts.mapInArrow(count_triggers, "trigger bigint, count bigint")
    hot_counts = (
        counts.groupBy("trigger")
        .agg(F.sum("count").alias("count"))
        .where(col("count") > shard_phrases / 2)
    )
    hot_triggers = spark.sparkContext.broadcast(
        hot_counts.toArrow()["trigger"].to_numpy().view(np.uint64)
    )

    def search_shard(payloads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_shard_repeats(parsing, payloads)

    def run_pass(trigger_pass: _TriggerPass) -> DataFrame:
        payloads = texts.mapInArrow(
            partial(_shard_entries, parsing, trigger_pass), _PAYLOAD_SCHEMA
        )
        return stored(
            payloads.groupBy("shard").applyInArrow(search_shard, _SPAN_SCHEMA)
        )

    return union_by_name(
        run_pass(_TriggerPass(i, n_passes, n_shards, hot_triggers))
        for i in range(n_passes)
    )


def _iter_slices(
    parsing: Parsing, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Split texts of any length into overlapping slices, yielding (batch, slice-relative text offsets, slice)."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        for start in range(0, len(data) - parsing.depth + 1, _SLICE_BYTES):
            yield batch, offsets - start, data[
                start : start + _SLICE_BYTES + parsing.depth - 1
            ]


def _buffer_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        n_bytes += array.nbytes
        if n_bytes >= _BUFFER_BYTES:
            combined = _concatenate(buffer)
            buffer = []
            n_bytes = 0
            yield combined
    if n_bytes:
        yield _concatenate(buffer)


def _concatenate(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays as opaque records, which NumPy copies whole rather than field by field."""
    return np.concatenate([array.view(f"V{array.itemsize}") for array in arrays]).view(
        arrays[0].dtype
    )


def _find_frequent_triggers(
    parsing: Parsing, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_trigger_hashes() -> Iterator[np.ndarray]:
        for _, offsets, data in _iter_slices(parsing, batches):
            yield row_hashes(
                sliding_window_view(data, parsing.width)[
                    parsing.phrases(data, offsets[1:])[0]
                ]
            )

    for hashes in _buffer_arrays(iter_trigger_hashes()):
        values, counts = np.unique(hashes.view(np.int64), return_counts=True)
        is_frequent = counts > max(1, share * len(hashes))
        yield pa.record_batch(
            {"trigger": values[is_frequent], "count": counts[is_frequent]}
        )


def _parse(
    parsing: Parsing,
    trigger_pass: _TriggerPass,
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    data: np.ndarray,
) -> np.ndarray:
    triggers, lead, trail = parsing.phrases(data, offsets[1:])
    in_pass = (
        row_hashes(sliding_window_view(data, parsing.width)[triggers]) >> 48
    ) % trigger_pass.count == trigger_pass.number
    triggers = triggers[in_pass]
    lead = lead[in_pass]
    trail = trail[in_pass]
    row_idx = np.searchsorted(offsets, triggers, "right") - 1
    entries = np.zeros(len(triggers), parsing.entry)
    entries["doc_id"], entries["variant"] = (
        batch["doc_id"].to_numpy()[row_idx],
        batch["variant"].to_numpy()[row_idx],
    )
    entries["position"], entries["lead"], entries["trail"] = (
        triggers - offsets[row_idx],
        lead,
        trail,
    )
    entries["context"] = parsing.contexts(data, triggers)
    parsing.trim(entries)
    run_starts = mark_run_starts(row_idx, _content_key(entries)) | (
        np.diff(triggers, prepend=0) > parsing.depth
    )
    entries["extent"] = reduce_over_runs(np.maximum, triggers, run_starts) - triggers
    return entries.compress(run_starts)


def _content_key(entries: np.ndarray) -> np.ndarray:
    """Return each entry's lead, trail and context fields as a single byte-string key."""
    offset = entries.dtype.fields["lead"][1]
    return entries.getfield(f"S{entries.itemsize - offset}", offset)


def _mark_exact_duplicates(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries grouped by content, and a mask of those that exactly duplicate an earlier document's entry.

    Duplicate input rows produce entries that are identical even in position; only one of each is kept.
    """
    if (has_duplicate_id := entries["variant"] != 0).any():
        unique_entries = np.unique(
            entries.compress(has_duplicate_id).view(f"V{entries.itemsize}")
        )
        entries = _concatenate([entries.compress(~has_duplicate_id), unique_entries])
    entries = entries.take(np.argsort(row_hashes(entries["context"])))
    doc_id = entries["doc_id"].copy()
    return entries, doc_id > reduce_over_runs(
        np.minimum, doc_id, mark_run_starts(_content_key(entries))
    )


def _shard_entries(
    parsing: Parsing, trigger_pass: _TriggerPass, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse texts into entries and pack them into payloads sharded by trigger hash.

    Exact duplicates within a buffer are resolved map-side and sharded by document id, so even a passage found in a
    third of the corpus reaches its trigger's shard only once per buffer. To avoid skew, entries with a hot trigger
    are expanded into individual suffixes, each sharded by a hash of its own bytes.
    """
    for entries in _buffer_arrays(
        _parse(parsing, trigger_pass, *chunk)
        for chunk in _iter_slices(parsing, batches)
    ):
        entries, is_duplicate = _mark_exact_duplicates(entries)
        keys = parsing.trigger_hashes(entries)
        is_hot = np.isin(keys, trigger_pass.hot_triggers.value) & ~is_duplicate
        keys[is_duplicate] = entries["doc_id"][is_duplicate]
        entries["context"][is_duplicate] = 0
        for mask, is_resolved in (
            (is_duplicate, True),
            (~is_duplicate & ~is_hot, False),
        ):
            yield _pack(
                entries,
                np.flatnonzero(mask),
                keys[mask] % trigger_pass.shards,
                is_resolved,
            )
        entries = entries.compress(is_hot)
        for start in range(0, len(entries), _SORT_BATCH_SIZE):
            suffixes = _expand_to_suffixes(
                parsing, entries[start : start + _SORT_BATCH_SIZE]
            )
            yield _pack(
                suffixes,
                np.arange(len(suffixes)),
                row_hashes(suffixes["context"]) % trigger_pass.shards,
                False,
            )


def _expand_to_suffixes(parsing: Parsing, entries: np.ndarray) -> np.ndarray:
    entry_idx, lead = parsing.suffixes(entries)
    suffixes = entries.take(entry_idx)
    suffixes["lead"], suffixes["trail"] = lead, parsing.reach - lead
    parsing.trim(suffixes)
    return suffixes


def _pack(
    entries: np.ndarray, indices: np.ndarray, shard_ids: np.ndarray, is_resolved: bool
) -> pa.RecordBatch:
    """Serialize the selected entries into one zstd-compressed payload per shard.

    Entropy coding halves the size of text compared with Spark's default shuffle compression.
    """
    order = np.lexsort((entries["doc_id"][indices], shard_ids))
    indices = indices[order]
    shard_ids = shard_ids[order].astype(np.int64)
    starts = np.flatnonzero(mark_run_starts(shard_ids))
    sizes = np.diff(starts, append=len(shard_ids)).astype(np.int32)
    codec = pa.Codec("zstd", 3)
    header_size = entries.dtype.fields["context"][1]
    payloads = []
    for start, size in zip(starts, sizes):
        raw = (
            entries.take(indices[start : start + size]).view(np.uint8).reshape(size, -1)
        )
        payloads.append(
            codec.compress(
                raw[:, :header_size].T.tobytes() + raw[:, header_size:].tobytes(),
                asbytes=True,
            )
        )
    columns = {
        "shard": shard_ids[starts],
        "settled": np.full(len(starts), is_resolved),
        "size": sizes,
    }
    return pa.record_batch({**columns, "parcel": pa.array(payloads, pa.binary())})


def _unpack(entry_dtype: np.dtype, batch: pa.RecordBatch) -> np.ndarray:
    codec = pa.Codec("zstd")
    header_size = entry_dtype.fields["context"][1]
    sizes = batch["size"].to_pylist()
    raw = np.empty((sum(sizes), entry_dtype.itemsize), np.uint8)
    start = 0
    for size, payload in zip(sizes, batch["parcel"]):
        content = np.frombuffer(
            codec.decompress(payload.as_buffer(), size * entry_dtype.itemsize), np.uint8
        )
        raw[start : start + size, :header_size] = (
            content[: size * header_size].reshape(header_size, size).T
        )
        raw[start : start + size, header_size:] = content[size * header_size :].reshape(
            size, -1
        )
        start += size
    return raw.ravel().view(entry_dtype)


def _find_shard_repeats(
    parsing: Parsing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, max_bytes = [np.zeros(0, parsing.entry)], 2 * _BUFFER_BYTES
    for batch in batches:
        is_duplicate = batch["settled"].to_numpy(zero_copy_only=False)
        yield _build_full_spans(
            parsing, _unpack(parsing.entry, batch.filter(is_duplicate))
        )
        buffer.append(_unpack(parsing.entry, batch.filter(~is_duplicate)))
        if sum(entries.nbytes for entries in buffer) > max_bytes:
            entries, is_duplicate = _mark_exact_duplicates(_concatenate(buffer))
            yield _build_full_spans(parsing, entries.compress(is_duplicate))
            buffer = [entries.compress(~is_duplicate)]
            max_bytes = max(max_bytes, 2 * buffer[0].nbytes)
    entries = _concatenate(buffer)
    buffer.clear()
    entries = entries.compress(_may_repeat(parsing, entries))
    n_partitions = len(entries) // _SORT_BATCH_SIZE + 1
    partition_ids = (parsing.trigger_hashes(entries) >> np.uint64(32)) % np.uint64(
        n_partitions
    )
    for partition_id in np.unique(partition_ids):
        yield _find_repeated_suffix_spans(
            parsing, entries.compress(partition_ids == partition_id)
        )


def _may_repeat(parsing: Parsing, entries: np.ndarray) -> np.ndarray:
    """Return a mask of candidate repeats, so that most unique text is pruned before sorting.

    A repeat must cover half of ``parsing.reach`` on at least one side of its trigger.
    """
    half_reach = parsing.reach // 2
    doc_id = entries["doc_id"]
    mask = np.zeros(len(entries), bool)
    for side, start in (("lead", parsing.reach - half_reach), ("trail", parsing.reach)):
        indices = np.flatnonzero(entries[side] >= half_reach)
        keys = row_hashes(
            entries["context"][indices, start : start + parsing.width + half_reach]
        )
        order = np.argsort(keys)
        indices = indices[order]
        run_starts = mark_run_starts(keys[order])
        mask[indices] |= reduce_over_runs(
            np.logical_or, mark_run_starts(doc_id[indices]) & ~run_starts, run_starts
        )
    return mask


def _find_repeated_suffix_spans(
    parsing: Parsing, entries: np.ndarray
) -> pa.RecordBatch:
    """Return, for each entry, the span of its suffixes that share a prefix with a suffix of an earlier document."""
    entry_idx, lead, run_starts = parsing.corpus_order(entries)
    doc_id = entries["doc_id"].copy()[entry_idx]
    is_duplicate = doc_id > reduce_over_runs(np.minimum, doc_id, run_starts)
    entry_idx = entry_idx[is_duplicate]
    lead = lead[is_duplicate]
    # All suffixes of an entry overlap at its trigger, so the outermost two cover the rest.
    max_lead = np.full(len(entries), -1)
    min_lead = np.full(len(entries), parsing.reach)
    np.maximum.at(max_lead, entry_idx, lead)
    np.minimum.at(min_lead, entry_idx, lead)
    entries["lead"], entries["trail"] = max_lead, parsing.reach - min_lead
    return _build_full_spans(parsing, entries.compress(max_lead >= 0))


def _build_full_spans(parsing: Parsing, entries: np.ndarray) -> pa.RecordBatch:
    start = entries["position"] - entries["lead"]
    end = entries["position"] + entries["extent"] + entries["trail"] + parsing.width
    key_columns = {name: entries[name].copy() for name in ("doc_id", "variant")}
    return pa.record_batch({**key_columns, "start": start, "end": end})


def _remove_spans(rows: pa.StructArray) -> dict[str, pa.Array]:
    data, offsets = flatten_bytes(rows.field("text"))
    spans = rows.field("spans")
    packed = spans.flatten().to_numpy()
    row_idx = spans.value_parent_indices().to_numpy()
    # Leave a one-byte gap between texts so that spans from adjacent rows are not merged.
    base = offsets[row_idx] + row_idx
    order = np.argsort(base + (packed >> 32))
    start, end = (base + (packed >> 32))[order], np.maximum.accumulate(
        (base + (packed & 0xFFFFFFFF))[order]
    )
    run_starts = start > np.append(-1, end)[:-1]
    row_idx, base, start, end = (
        row_idx[run_starts],
        base[run_starts],
        start[run_starts],
        end[np.roll(run_starts, -1)],
    )
    merged_spans = pa.StructArray.from_arrays(
        list(np.int32([start - base, end - base])), ["start", "end"]
    )
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))

    content, start, end = (
        data.tobytes(),
        (start - row_idx).tolist(),
        (end - row_idx).tolist(),
    )
    kept_bytes, kept_text = [], []
    for low, high, text_start, text_end in zip(
        span_offsets, span_offsets[1:], offsets, offsets[1:]
    ):
        chunks = [
            content[a:b]
            for a, b in zip([text_start, *end[low:high]], [*start[low:high], text_end])
        ]
        kept_bytes.append(b"".join(chunks))
        kept_text.append("".join(chunk.decode(errors="ignore") for chunk in chunks))
    return {
        "removed_spans": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), merged_spans
        ),
        "kept_bytes": pa.array(kept_bytes, pa.binary()),
        "kept_text": pa.array(kept_text, pa.string()),
    }
