"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage's output is checkpointed as Parquet in shared scratch storage and read by the next, so executor loss only
requires recomputing part of one stage. Every stage except the last returns ``DOCUMENT_COLUMNS``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from balcao.llm import bpe, mixing, quality, repeats, simhash
from balcao.llm.queries import BPE_FILE, MIXTURE, quality_rules
from balcao.llm.tables import read_table, stored

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null, empty or toxic text."""
    return quality.filter_by_rules(
        docs.select(DOCUMENT_COLUMNS), quality_rules(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document. Rows left with empty text are kept."""
    deduplicated = repeats.remove_repeats(docs.select(DOCUMENT_COLUMNS), min_bytes=50)
    column_updates = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("bigint"),
    }
    return deduplicated.withColumns(column_updates).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mixture. Null counts as a separate source."""
    return mixing.apply_mix_plan(
        mixing.plan_mix(docs.select(DOCUMENT_COLUMNS), MIXTURE)
    ).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as BPE token ``ids`` and flag whether it round-trips. Null text produces no tokens."""
    tokenizer_path = bpe.get_tokenizer_path(BPE_FILE)
    decoded = bpe.decode(
        bpe.encode(docs.select(DOCUMENT_COLUMNS), tokenizer_path), tokenizer_path
    )
    round_trip = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("ids").cast("bigint")
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        n_tokens.alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
