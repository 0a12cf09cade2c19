"""Flag the first row per key in a file-backed DataFrame without shuffling the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    collect_list,
    expr,
    get,
    inline,
    map_from_entries,
    struct,
    when,
    xxhash64,
)

from balcao.functions.columns import flag
from balcao.operators.frames import get_file_metadata, union_by_name
from balcao.operators.joins import LookupTable
from balcao.operators.sieve import BloomFilter
from balcao.session import materialize

_ROW_POSITION_COLUMNS = ("_file", "_row")
# Bitmap layout: one bit per row, 64 consecutive rows of a file per word, and 64 words per block.
_BLOCK_KEY = ("_file", "_block")


def mark_first_row_in_place(
    df: DataFrame, key: str, order_col: str, tiebreaker: Column, flag_col: str
) -> DataFrame | None:
    """Add ``flag_col``, set to 1 on exactly one row per key: the first by ``order_col`` (nulls first) and ``tiebreaker``.

    Each task shuffles one candidate per key with its file position, and the selected positions are broadcast as a
    bitmap. Returns None if ``df`` is not read directly from files, or if the bitmap is too large to broadcast.
    """
    metadata = get_file_metadata(df)
    if metadata is None:
        return None
    indexed = df.withColumns(
        {"_file": xxhash64(metadata["file_path"]), "_row": metadata["row_index"]}
    )
    bitmap = LookupTable(
        _blocks(_build_first_row_bitmap(indexed, key, order_col, tiebreaker)),
        _BLOCK_KEY,
        small_side=True,
    )
    if not bitmap.fits_broadcast:
        return None
    is_marked = get("_words", "_word").bitwiseAND(col("_bits")) != 0
    return bitmap.attach(_with_bitmap_position(indexed)).select(
        *df.columns, flag(is_marked).alias(flag_col)
    )


def _build_first_row_bitmap(
    indexed: DataFrame, key: str, order_col: str, tiebreaker: Column
) -> DataFrame:
    """Build the first-row bitmap. ``tiebreaker`` is evaluated only for tied keys and Bloom filter false positives."""
    # Ascending and descending position order select the same row unless several tie on the minimum ``order_col``.
    position_asc = struct(order_col, *_ROW_POSITION_COLUMNS)
    position_desc = struct(
        order_col, *(bitwise_not(name).alias(name) for name in _ROW_POSITION_COLUMNS)
    )
    bounds = indexed.groupBy(key).agg(
        F.min(position_asc).alias("_first"), F.min(position_desc).alias("_last")
    )
    is_tied = expr("_first._file != ~_last._file OR _first._row != ~_last._row")
    first_rows = _with_bitmap_position(
        bounds.select(
            "_first._file", "_first._row", when(is_tied, struct(key)).alias("_tied")
        )
    )
    untied_bits = bit_or(when(col("_tied").isNull(), col("_bits")))
    per_word = first_rows.repartition(*_BLOCK_KEY).groupBy(*_BLOCK_KEY, "_word")
    words = materialize(
        per_word.agg(untied_bits.alias("_bits"), collect_list("_tied").alias("_tied"))
    )

    tie_candidates = BloomFilter(words.select(inline("_tied")), [key]).candidates(
        indexed
    )
    resolved_ties = tie_candidates.groupBy(key).agg(
        F.min(struct(order_col, tiebreaker, *_ROW_POSITION_COLUMNS)).alias("_first")
    )
    return union_by_name(
        [
            words.drop("_tied"),
            _with_bitmap_position(resolved_ties.select("_first._file", "_first._row")),
        ]
    )


def _with_bitmap_position(indexed: DataFrame) -> DataFrame:
    """Replace the row index with its bitmap block, word index and bit mask."""
    position_exprs = {
        "_block": "_row div 4096",
        "_word": "int(_row div 64 % 64)",
        "_bits": "shiftleft(1L, int(_row % 64))",
    }
    return indexed.withColumns(
        {name: expr(sql) for name, sql in position_exprs.items()}
    ).drop("_row")


def _blocks(words: DataFrame) -> DataFrame:
    merged = (
        words.repartition(*_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY, "_word")
        .agg(bit_or("_bits").alias("_bits"))
    )
    word_maps = merged.groupBy(*_BLOCK_KEY).agg(
        map_from_entries(collect_list(struct("_word", "_bits"))).alias("_found")
    )
    return word_maps.selectExpr(
        *_BLOCK_KEY, "transform(sequence(0, 63), word -> _found[word]) AS _words"
    )
