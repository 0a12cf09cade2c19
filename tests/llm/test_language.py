import math
from collections import Counter
from zlib import crc32

import pytest

from balcao.llm import queries
from balcao.llm.language import identify_language, train_language_model
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, read_sample_rows
from tests.support import get_sample_dir

LABELLED_SCHEMA = "text string, lang string"
LABELLED_EXAMPLES = [
    ("The cat sat on the mat", "en"),
    ("with the other", "en"),
    ("der Bär ißt schön", "de"),
]


def count_ngrams(text: str) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[start : start + order]
        for order in (1, 2)
        for start in range(len(padded) - order + 1)
    )


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    invalid_examples = [(None, "fr"), ("123", "fr"), ("unlabelled", None)]
    model = train_language_model(
        spark.createDataFrame(LABELLED_EXAMPLES + invalid_examples, LABELLED_SCHEMA),
        orders=(1, 2),
        hash_bits=20,
    )
    counts_by_lang = {
        lang: sum(
            (count_ngrams(text) for text, label in LABELLED_EXAMPLES if label == lang),
            Counter(),
        )
        for lang in ("de", "en")
    }
    vocabulary = counts_by_lang["de"] + counts_by_lang["en"]
    texts = ["her", "Bäche", "so"]
    for text, row in zip(
        texts,
        identify_language(documents(spark, list(enumerate(texts))), model).collect(),
    ):
        ngrams = [
            ngram for ngram in count_ngrams(text).elements() if ngram in vocabulary
        ]
        joint_probs = {"de": 1 / 3, "en": 2 / 3}
        for lang, counts in counts_by_lang.items():
            joint_probs[lang] *= math.prod(
                (counts[ngram] + 0.5) / (counts.total() + 0.5 * len(vocabulary))
                for ngram in ngrams
            )
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        assert row.score == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
        )


def test_handles_edge_cases_and_does_not_truncate_long_text(spark):
    model = train_language_model(
        spark.createDataFrame(LABELLED_EXAMPLES, LABELLED_SCHEMA)
    )
    rows = [
        (1, "the cat " * 20_000 + "der Bär ißt schön " * 40_000),
        (2, "12 + 3 = 15 😀"),
        *EDGE_CASE_DOCUMENTS,
    ]
    predictions = identify_language(
        documents(spark, rows, "score", "lang"), model
    ).collect()
    assert [
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    ] == [2, 9001, 9002, 9003]
    assert len(predictions) == len(rows) and predictions[0].lang_pred == "de"


def test_ties_are_broken_alphabetically(spark):
    model = train_language_model(
        spark.createDataFrame([("same", "zz"), ("same", "aa")], LABELLED_SCHEMA)
    )
    assert identify_language(documents(spark, [(1, "same")]), model).first()[2:] == (
        "aa",
        0.5,
    )


def test_model_with_many_languages_respects_size_limit(spark):
    examples = [(chr(0x4E00 + n) * 5, f"l{n:02}") for n in range(40)]
    labelled_df = spark.createDataFrame(examples * 2, LABELLED_SCHEMA).coalesce(1)
    model = train_language_model(labelled_df, max_model_bytes=2**20)
    assert model.log_likelihoods.nbytes <= 2**20
    assert all(
        row.lang == row.lang_pred
        for row in identify_language(labelled_df, model).collect()
    )


def test_empty_inputs(spark):
    model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        identify_language(documents(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, get_sample_dir("sf0.01")).collect()
    }
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        doc
        for doc in read_sample_rows("documents")
        if predictions[doc["doc_id"]].held_out
    ]
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct) > 0
