from collections import Counter

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from balcao.llm.bpe import get_tokenizer_path
from balcao.llm.queries import BPE_FILE
from balcao.llm.tables import stored
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import get_sample_dir


def corpus(spark, rows: list[tuple]):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": lit(None).cast("string"),
    }
    return documents(spark, rows, "copies", "ids", "kept_text").withColumns(
        {**metadata_columns, "n_chars": length("text").cast("bigint")}
    )


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: generate_text(n, 2_000) for n in range(1, 9)}
    passage = generate_text(20, 60)
    dirty_texts = {
        11: clean_texts[1],
        12: f"{clean_texts[2]} more",
        13: clean_texts[3].upper(),
        14: f"{passage} {generate_text(21, 99)}",
    }
    dirty_texts[15] = f"{generate_text(22, 99)}.{passage}"
    docs = corpus(
        spark, [*clean_texts.items(), *dirty_texts.items(), *EDGE_CASE_DOCUMENTS]
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, "unused"))
        outputs.append(docs.collect())
    filtered, doc_deduped, passage_deduped, mixed, encoded = outputs

    assert sorted(row.doc_id for row in filtered) == [*clean_texts, 11, 12, 14, 15]
    assert sorted(row.doc_id for row in doc_deduped) == [*clean_texts, 14, 15]
    expected_texts = {
        **clean_texts,
        14: dirty_texts[14],
        15: f"{generate_text(22, 99)}.",
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in passage_deduped} == {
        n: (text, len(text)) for n, text in expected_texts.items()
    }
    assert set(mixed) == set(passage_deduped) and set(Counter(mixed).values()) == {1, 2}
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    expected = [(row.doc_id, tokenizer.encode(row.text).ids, True) for row in mixed]
    assert sorted((row.doc_id, row.ids, row.round_trip) for row in encoded) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "stage, fewest, most",
    [
        (corpus_pipeline.filter_quality, 0, 0),
        (corpus_pipeline.drop_near_duplicates, 7, 7),
        (corpus_pipeline.cut_repeated_passages, 11, 11),
        (corpus_pipeline.mix_sources, 11, 22),
        (corpus_pipeline.encode_tokens, 11, 11),
    ],
)
def test_each_stage_handles_edge_cases(spark, stage, fewest, most):
    result = stage(spark, corpus(spark, EDGE_CASE_DOCUMENTS), "unused")
    assert fewest <= len(result.collect()) <= most
    assert (
        stage is corpus_pipeline.encode_tokens
        or result.columns == corpus_pipeline.DOCUMENT_COLUMNS
    )


def test_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_pipeline_retains_most_sample_documents_and_tokens_round_trip(spark):
    rows = corpus_pipeline.run_pipeline(spark, get_sample_dir("sf0.001")).collect()
    assert len({row.doc_id for row in rows}) > 100 and all(
        row.round_trip for row in rows
    )
