"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from balcao.llm.arrays import rolling_hashes, mark_run_starts
from balcao.llm.tables import stored
from balcao.llm.tasks import prepare_workers, to_valid_text, with_computed_columns

UNDETERMINED = "und"

_SLICE_CHARACTERS = 2**15
_MAX_BUFFERED_LANGUAGES = 32
_DOC_COUNT_BUCKET = -1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: log priors per language, and log likelihoods of shape (hash buckets, languages)."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, from its sparse n-gram counts times the log-likelihood matrix."""
        scores = np.tile(self.log_priors, (len(texts), 1))
        hash_bits = len(self.log_likelihoods).bit_length() - 1
        for rows, buckets in _hash_ngrams(texts, self.orders, hash_bits):
            run_starts = np.flatnonzero(mark_run_starts(rows))
            scores[rows[run_starts]] += np.add.reduceat(
                self.log_likelihoods.take(buckets, axis=0), run_starts
            )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _hash_ngrams(
    texts: pa.Array, orders: tuple[int, ...], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash bucket of every n-gram in the lowercased texts, in slices of bounded size."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_to_row = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    for start in range(0, len(chars), _SLICE_CHARACTERS):
        for order in orders:
            buckets = rolling_hashes(
                chars[start : start + _SLICE_CHARACTERS + order - 1], order
            ) >> (32 - hash_bits)
            rows = char_to_row[start : start + len(buckets)]
            within_row = (
                rows
                == char_to_row[start + order - 1 : start + order - 1 + len(buckets)]
            )
            if within_row.any():
                yield rows[within_row], buckets[within_row]


def train_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    orders: tuple[int, ...] = (1, 2, 3, 4),
    hash_bits: int = 18,
    smoothing: float = 0.5,
    max_model_bytes: int = 2**25,
) -> LanguageModel:
    """Train on the full text of every labelled row that contains a letter. Rows are not deduplicated.

    Counts are pre-aggregated in each task before the shuffle. The model has ``2 ** hash_bits`` buckets per language,
    reduced as needed to fit all languages within ``max_model_bytes``.
    """
    prepare_workers(labelled_docs.sparkSession)
    examples = labelled_docs.select(
        col(label_col).cast("string").alias("label"),
        to_valid_text(text_col).alias("text"),
    )
    examples = examples.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    partial_counts = examples.mapInArrow(
        partial(_count, orders, hash_bits), "label string, bucket bigint, count bigint"
    )
    counts = stored(
        partial_counts.groupBy("label", "bucket").agg(F.sum("count").alias("count"))
    )

    doc_counts = counts.where(col("bucket") == _DOC_COUNT_BUCKET)
    model_bits = min(
        hash_bits,
        (max_model_bytes // (4 * max(1, doc_counts.count()))).bit_length() - 1,
    )
    if model_bits < min(hash_bits, 8):
        raise ValueError(
            f"{label_col} has too many distinct values for a model of {max_model_bytes} bytes."
        )
    rebucketed = counts.groupBy(
        "label", shiftright("bucket", hash_bits - model_bits).alias("bucket")
    ).sum("count")
    count_table = rebucketed.toDF("label", "bucket", "count").toArrow()
    languages = sorted(count_table["label"].unique().to_pylist())
    count_matrix = np.zeros((2**model_bits + 1, len(languages)))
    language_idx = pc.index_in(count_table["label"], pa.array(languages, pa.string()))
    count_matrix[count_table["bucket"].to_numpy(), language_idx.to_numpy()] = (
        count_table["count"].to_numpy()
    )

    ngram_counts = count_matrix[:_DOC_COUNT_BUCKET]
    class_counts = count_matrix[_DOC_COUNT_BUCKET]
    seen = ngram_counts.any(axis=1, keepdims=True)
    # Buckets unseen in every language carry no evidence; smoothing them would favour the rarest language.
    likelihoods = np.where(
        seen,
        (ngram_counts + smoothing)
        / (ngram_counts.sum(axis=0) + smoothing * max(1, seen.sum())),
        1,
    )
    log_priors = np.log(class_counts / class_counts.sum())
    return LanguageModel(
        tuple(languages), orders, log_priors, np.log(likelihoods).astype(np.float32)
    )


def _count(
    orders: tuple[int, ...], hash_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_counts, doc_counts = {}, Counter()

    def flush_counts(label: str) -> pa.RecordBatch:
        counts = buffered_counts.pop(label)
        buckets = np.flatnonzero(counts)
        columns = {
            "bucket": np.append(buckets, _DOC_COUNT_BUCKET),
            "count": np.append(counts[buckets], doc_counts.pop(label)),
        }
        return pa.record_batch({"label": pa.repeat(label, len(buckets) + 1), **columns})

    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            if label not in buffered_counts:
                if len(buffered_counts) == _MAX_BUFFERED_LANGUAGES:
                    yield flush_counts(min(buffered_counts, key=doc_counts.get))
                buffered_counts[label] = np.zeros(2**hash_bits, np.int64)
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            doc_counts[label] += len(texts)
            for _, buckets in _hash_ngrams(texts, orders, hash_bits):
                np.add.at(buffered_counts[label], buckets, 1)
    yield from map(flush_counts, list(buffered_counts))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Ties are broken alphabetically. Texts that are null or contain no letters get ``und`` with score 0, as do all
    texts if the model has no languages. Rows are classified independently, empty input gives empty output, and
    existing columns with either name are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> dict[str, pa.Array]:
        labels = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        label_idx = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        if broadcast_model.value.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            posteriors = broadcast_model.value.posteriors(texts.filter(has_letter))
            label_idx[has_letter], scores[has_letter] = posteriors.argmax(
                axis=1
            ), posteriors.max(axis=1)
        return {"lang_pred": labels.take(label_idx), "score": scores}

    return with_computed_columns(
        docs,
        partial(map, predict),
        to_valid_text(text_col),
        "lang_pred string, score double",
    )
