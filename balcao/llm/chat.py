"""Format conversations as training windows that fit a token budget, with a loss mask.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent control token injection, text is escaped
by inserting a backslash between ``<`` and ``|``, in addition to any already there. Roles are percent-encoded.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balcao.llm.bpe import BytePairEncoder, broadcast_vocabulary
from balcao.llm.tasks import cache_per_task, prepare_workers, to_valid_text
from balcao.operators.joins import LookupTable
from balcao.operators.ranking import with_running_totals
from balcao.session import shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW_SCHEMA = (
    "first_turn bigint, n_context_turns int, n_new_turns int, n_tokens bigint, text string, "
    "loss_spans array<struct<start: int, end: int>>, conversation_turns bigint"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, "
    "n_windows bigint"
)
_ROWS_PER_BATCH = 256
_MAX_BUFFERED_WINDOWS = 256


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits on total size (``max_tokens``) and overlap (``history_turns`` and ``history_tokens``)."""

    max_tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512


class Turn(NamedTuple):
    role: str
    head: str
    body: str
    tokens: int


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into a (role, text) pair per turn."""
    turns = (
        turn.removeprefix(TURN_START).split("\n", 1)
        for turn in window_text.split(TURN_END)[:-1]
    )
    return [(unquote(role), unescape(body)) for role, body in turns]


def format_windows(
    turns_df: DataFrame,
    tokenizer_path: str,
    budget: WindowBudget = WindowBudget(),
    segment_turns: int = 1_024,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    A window's ``text`` starts with ``n_context_turns`` repeated from earlier windows: the conversation's first system
    turn and as much recent history as the budget allows. These are followed by ``n_new_turns``, starting at the
    zero-based index ``first_turn`` out of ``conversation_turns``. ``loss_spans`` holds the code point ranges of the new
    assistant texts, so each is a training target exactly once. Text is never truncated: a turn too long to fit with
    the system turn gets a window without history, whose ``n_tokens`` exceeds the budget.

    Turns are ordered by number, nulls last, then by role and text; duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null id form one conversation. Other columns are ignored. Conversations longer
    than ``segment_turns`` are split into segments of that length and formatted in parallel, with each segment
    starting a new window. Empty input produces no windows.
    """
    if budget.history_turns > segment_turns:
        raise ValueError(
            "A segment must be at least as long as the history that a window repeats."
        )
    load_encoder = cache_per_task(
        broadcast_vocabulary(turns_df.sparkSession, tokenizer_path)
    )
    turn = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    normalized_df = turns_df.select(
        "conv_id",
        turn.alias("turn"),
        to_valid_text("role").alias("role"),
        to_valid_text("text").alias("text"),
    )
    turn_counts_df = (
        normalized_df.groupBy("conv_id")
        .agg(count("*").alias("turns"))
        .where(col("turns") > segment_turns)
    )
    long_conversations = LookupTable(
        turn_counts_df.select("conv_id"), ["conv_id"], null_safe=True
    )

    segments_df = normalized_df.selectExpr(
        "*", "0L AS segment", "bigint(NULL) AS total"
    )
    if not long_conversations.is_empty:
        long_segments_df = _assign_segments(
            long_conversations.attach(normalized_df, "left_semi"),
            segment_turns,
            budget.history_turns,
        )
        segments_df = long_conversations.attach(segments_df, "left_anti").unionByName(
            long_segments_df
        )
    partitioned_df = segments_df.select(
        "conv_id", "segment", "total", "turn", "role", "text"
    ).repartition("conv_id", "segment")
    format_segment = partial(_format_segment, load_encoder, budget, segment_turns)
    return _map_sorted_groups(
        partitioned_df.sortWithinPartitions(*partitioned_df.columns),
        3,
        format_segment,
        _WINDOW_SCHEMA,
    )


def _number_turns(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Number each conversation's turns from 0 and add their ``total``, in parallel even if all rows are duplicates."""
    order_cols = ["turn", "role", "text"]
    totals_df = with_running_totals(
        turns_df.groupBy("conv_id", *order_cols).count(),
        ["conv_id"],
        order_cols,
        {"turns": col("count")},
    )
    ranges_df = totals_df.select(
        "conv_id",
        "role",
        "text",
        col("group_turns").alias("total"),
        expr("running_turns - 1 AS last"),
        expr(
            f"explode(sequence(running_turns - count, running_turns - 1, {segment_turns})) AS first"
        ),
    )
    # An explicit partition count stops Spark from coalescing the small partitions before the ranges are exploded.
    ranges_df = ranges_df.repartition(
        shuffle_partitions(turns_df.sparkSession), "conv_id", "first"
    )
    turn = expr(
        f"explode(sequence(first, least(first + {segment_turns - 1}, last))) AS turn"
    )
    return ranges_df.select("conv_id", "total", turn, "role", "text")


def _assign_segments(
    turns_df: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Assign turns to segments, replicating the earlier turns that each segment may need as context."""
    turns_df = _number_turns(turns_df, segment_turns)
    turn_segment = expr(f"turn div {segment_turns}")
    last_segment = expr(f"(total - 1) div {segment_turns}")
    overlap_end = least(
        expr(f"(turn + {history_turns}) div {segment_turns}"), last_segment
    )
    system_df = turns_df.where(col("role") == SYSTEM).groupBy("conv_id", "total")
    system_df = system_df.agg(
        F.min(struct("turn", "role", "text")).alias("first")
    ).select("conv_id", "total", "first.*")
    columns = ["conv_id", "total", "turn", "role", "text"]
    segments_df = turns_df.select(
        *columns, explode(sequence(turn_segment, overlap_end)).alias("segment")
    )
    return segments_df.union(
        system_df.where(overlap_end < last_segment).select(
            *columns, explode(sequence(overlap_end + 1, last_segment))
        )
    )


def _format_segment(
    load_encoder: Callable[[], BytePairEncoder],
    budget: WindowBudget,
    segment_turns: int,
    key: tuple,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    _, segment, total_turns = key
    encoder = load_encoder()
    first_turn = segment * segment_turns
    turns, n_prior_turns = [], 0
    for turn_number, role, text in rows:
        header = f"{TURN_START}{quote(role)}\n"
        body = escape(text)
        turns.append(
            Turn(role, header, body, len(encoder.encode(header + body + TURN_END)))
        )
        n_prior_turns += 0 <= turn_number < first_turn
    for context_indices, new_indices in choose_windows(turns, budget, n_prior_turns):
        parts, loss_spans, offset = [], [], 0
        for i in [*context_indices, *new_indices]:
            role, header, body, _ = turns[i]
            if i in new_indices and role == ASSISTANT:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            parts.append(header + body + TURN_END)
            offset += len(parts[-1])
        n_tokens = sum(turns[i].tokens for i in [*context_indices, *new_indices])
        yield first_turn + new_indices.start - n_prior_turns, len(context_indices), len(
            new_indices
        ), n_tokens, "".join(parts), loss_spans, total_turns or len(turns)


def choose_windows(
    turns: Sequence[Turn], budget: WindowBudget, start: int = 0
) -> Iterator[tuple[list[int], range]]:
    """Yield each window's context and new turn indices from ``start``, using binary search on token prefix sums."""
    prefix_sums = [0, *accumulate(turn.tokens for turn in turns)]
    system_index = next(
        (i for i, turn in enumerate(turns) if turn.role == SYSTEM), len(turns)
    )
    while start < len(turns):
        pinned_indices = [system_index] if system_index < start else []
        available_tokens = budget.max_tokens - sum(
            turns[i].tokens for i in pinned_indices
        )
        history_budget = min(
            budget.history_tokens, available_tokens - turns[start].tokens
        )
        min_history_start = max(
            start - budget.history_turns, system_index + 1 if pinned_indices else 0
        )
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
        )
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield [*pinned_indices, *range(history_start, start)], range(start, stop)
        start = stop


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests of :func:`format_windows` output, to verify nothing was lost or duplicated.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of the ``n_turns`` non-context turns.
    ``loss_sha256`` hashes the unescaped text in the loss spans, whose length is ``loss_chars``. Windows may be in any
    order. A short conversation whose windows are contiguous within a partition is hashed map-side, so its text is not
    shuffled. Any other conversation is streamed through a single task in batches, because its windows must be hashed
    in order.
    """
    prepare_workers(windows_df.sparkSession)
    nested_df = windows_df.select(
        "conv_id", struct(*StructType.fromDDL(_WINDOW_SCHEMA).names).alias("window")
    )
    preaggregated_df = _map_sorted_groups(
        nested_df,
        1,
        _digest_if_complete,
        f"digests struct<{_DIGEST_SCHEMA}>, window struct<{_WINDOW_SCHEMA}>",
    )
    sorted_df = preaggregated_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window.first_turn"
    )
    return _map_sorted_groups(sorted_df, 1, _digest_remaining, _DIGEST_SCHEMA)


def _digest_if_complete(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    windows = map(itemgetter(0), rows)
    buffer = list(islice(windows, _MAX_BUFFERED_WINDOWS))
    bounds = [
        *(window["first_turn"] for window in buffer),
        buffer[0]["conversation_turns"],
    ]
    if bounds == [0, *accumulate(window["n_new_turns"] for window in buffer)]:
        yield _digest(buffer), None
        buffer = []
    yield from ((None, window) for window in chain(buffer, windows))


def _digest_remaining(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    for digests, window in rows:
        yield (
            tuple(digests.values())
            if digests
            else _digest(chain([window], map(itemgetter(1), rows)))
        )


def _digest(windows: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for n_context_turns, window_text, loss_spans in map(
        itemgetter("n_context_turns", "text", "loss_spans"), windows
    ):
        for role, text in parse_turns(window_text)[n_context_turns:]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        target_text = "".join(
            unescape(window_text[span["start"] : span["end"]]) for span in loss_spans
        )
        loss_hash.update(target_text.encode())
        loss_chars += len(target_text)
        formatted_chars += len(window_text)
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _map_sorted_groups(
    df: DataFrame,
    n_key_cols: int,
    group_fn: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream consecutive rows with equal leading columns through ``group_fn``, prepending ``conv_id`` to each result."""
    output_schema = StructType(
        [df.schema["conv_id"], *StructType.fromDDL(schema)]
    ).toNullable()
    record_type = pa.struct(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        groups = groupby(rows, itemgetter(slice(n_key_cols)))
        get_values = itemgetter(slice(n_key_cols, None))
        output_rows = (
            (key[0], *row)
            for key, group in groups
            for row in group_fn(key, map(get_values, group))
        )
        while batch := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, record_type))

    return df.mapInArrow(process_batches, output_schema)
