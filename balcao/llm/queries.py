"""Queries that run the corpus operators with production settings over full tables in a data directory."""

from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    isnull,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from balcao.llm import (
    bpe,
    extraction,
    language,
    mixing,
    neighbours,
    quality,
    repeats,
    simhash,
    wordpiece,
)
from balcao.llm.tables import has_table, read_table
from balcao.llm.tasks import to_valid_text, with_computed_columns

BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
MIXTURE = mixing.Mixture(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    path = bpe.get_tokenizer_path(BPE_FILE)
    df = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), path), path)
    df = with_computed_columns(
        df, partial(map, _hash_token_ids), col("ids"), "ids_sha256 string"
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return df.select(
        "doc_id", n_tokens, "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def _hash_token_ids(id_lists: pa.ListArray) -> dict[str, pa.Array]:
    ids = id_lists.values.to_numpy().astype("<u4")
    offsets = id_lists.offsets.to_pylist()
    digests = [
        sha256(ids[start:end]).hexdigest() for start, end in zip(offsets, offsets[1:])
    ]
    return {"ids_sha256": pa.array(digests, pa.string())}


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the smallest id in its connected component.

    Documents are linked if the Hamming distance between their fingerprints is at most 3.
    """
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    tree = extraction.train_block_tree(extraction.build_example_blocks(spark))
    pages = extraction.extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    model = language.train_language_model(docs.where(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates passages of 50+ bytes from earlier ones, and hash the remainder."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_bytes = octet_length(to_valid_text("text")).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = wordpiece.read_vocabulary(bpe.get_tokenizer_path(WORD_PIECE_FILE))
    counts = wordpiece.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10
    )


def quality_rules(spark: SparkSession, data_dir: str) -> tuple[quality.Rule, ...]:
    """Return the default rules, plus a blocklist rule learned from the ``labels`` table if it exists."""
    if not has_table(spark, data_dir, "labels"):
        return quality.RULES
    blocklist = quality.learn_blocklist(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return (*quality.RULES, blocklist.rule)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    measure_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    df = quality.apply_rules(
        docs,
        quality.order_rules(docs, quality_rules(spark, data_dir)),
        measures=measure_cols,
    )
    measures = quality.Measures(to_valid_text("text"), measure_cols)
    base_failed = quality.TOO_SHORT.rejects(
        measures
    ) | quality.REPEATED_PASSAGES.rejects(measures)
    return df.select(
        "doc_id",
        *measure_cols,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix of 150% of the corpus, capped at two epochs per source."""
    mix_plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )
