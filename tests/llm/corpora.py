"""Synthetic test documents and edge-case rows that every operator must handle."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import get_sample_dir

SYLLABLES = [
    "an",
    "be",
    "ço",
    "du",
    "é",
    "fi",
    "go",
    "ß",
    "ju",
    "ka",
    "lo",
    "mi",
    "no",
    "pü",
    "ra",
    "si",
]

# Null, empty and blank texts, unusual whitespace and scripts, duplicate rows, an ID shared by two texts, and null IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "One"),
    (
        9005,
        "a b c \x00 \x1c 漢字かな 😀👍🏽 İSTANBUL ÉCOLE <|endoftext|> it's  42\r\n\r\n",
    ),
    (9006, "this row comes twice, and is long enough to count as a repeated passage"),
    (9006, "this row comes twice, and is long enough to count as a repeated passage"),
    (
        9007,
        "this row comes twice, and is long enough to count as a repeated passage, again",
    ),
    (
        9007,
        "one id has two different texts, of which this one is the second to be listed",
    ),
    (
        None,
        "one id has two different texts, of which this one is the second to be listed",
    ),
    (None, "nobody's text"),
]


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows. Extra columns are maps, which Spark cannot sort, group or hash."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns(
        {name: create_map(lit(name), lit(1)) for name in extra_columns}
    )


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()
