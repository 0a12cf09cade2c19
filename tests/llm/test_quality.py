import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col, count, crc32, lit, raise_error

from balcao.llm import queries
from balcao.llm.quality import (
    RULES,
    TOO_SHORT,
    WORD_PATTERN,
    Blocklist,
    Rule,
    apply_rules,
    order_by_cost_efficiency,
    filter_by_rules,
    learn_blocklist,
    order_rules,
)
from balcao.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_dir

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def compute_expected_counts(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng, fragments = Random(0), ["a ", "b ", "a\n", "\n", "😀#\t"]
    rows = [
        (n, "".join(rng.choices(fragments, [9, 9, 2, 1, 1], k=n))) for n in range(120)
    ]
    rows += [
        (200, "x " * 8),
        (201, "x " * 9),
        (202, f"{generate_text(1, 40_000)}\n{generate_text(1, 12)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = apply_rules(
        documents(spark, rows, "n_words", "rejected_by"), RULES, measures=COUNT_COLUMNS
    )
    assert result_df.select(COUNT_COLUMNS).collect() == [
        compute_expected_counts(text) for _, text in rows
    ]


def test_each_rule_rejects_its_violation_and_clean_text_passes(spark):
    # Synthetic texts: one clean, the rest each built to violate a rule.
    clean_text = generate_text(1, 200)
    texts_by_rule = {
        None: clean_text,
        "too_short": generate_text(1, 19),
        "repeated_passages": f"{clean_text} {generate_text(1, 60)}",
        "repeated_lines": "\n".join(
            f"{generate_text(n, 30)}\nhome\nhome" for n in range(9)
        ),
        "symbols": clean_text.replace(" ", " | "),
        "shouting": clean_text.upper(),
        "numbers": " ".join(str(n) for n in range(100)),
        "insults": f"{clean_text} you stupid idiot",
    }
    docs = documents(spark, list(enumerate(texts_by_rule.values())), "kept")
    assert [row.rejected_by for row in apply_rules(docs, RULES).collect()] == list(
        texts_by_rule
    )
    assert (
        filter_by_rules(docs.union(docs)).collect()
        == docs.where("doc_id = 0").collect() * 2
    )


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "exploding", lambda metrics: raise_error(metrics.text).cast("boolean")
    )
    result_df = apply_rules(
        documents(spark, [(1, "short"), (2, None)]), [TOO_SHORT, raising_rule]
    )
    assert [row.rejected_by for row in result_df.collect()] == [
        "too_short",
        "too_short",
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = [
        ((True, True, False, False), 50),
        ((False, False, True, False), 10),
        ((False, False, False, False), 40),
    ]
    assert order_by_cost_efficiency([2, 1, 4, 0.5], outcomes) == [1, 2, 3, 0]
    assert order_by_cost_efficiency([200, 100, 4, 0.5], outcomes) == [2, 1, 3, 0]


def test_rule_with_no_sample_rejections_is_ordered_last(spark):
    noop_rule = Rule("idle", lambda metrics: lit(None).cast("boolean"))
    assert order_rules(
        documents(spark, EDGE_CASE_DOCUMENTS), [noop_rule, TOO_SHORT]
    ) == [TOO_SHORT, noop_rule]


def generate_toxic_text(seed: int) -> str:
    """Generate text containing two made-up toxic words."""
    return f"{generate_text(seed, 20)} Zorx! {generate_text(seed + 1_000, 20)} qwëy, {generate_text(seed + 2_000, 20)}"


def test_blocklist_learns_toxic_words_and_ignores_duplicate_documents(spark):
    clean_rows = [(n, generate_text(n, 60)) for n in range(100)]
    toxic_rows = [(n, generate_toxic_text(n)) for n in range(100, 110)] + [
        (n, f"{generate_toxic_text(100)} quoted often") for n in range(110, 300)
    ]
    labels = (
        [(n, 0) for n, _ in clean_rows + EDGE_CASE_DOCUMENTS]
        + [(n, 1) for n, _ in toxic_rows]
        + [(100, 0), (1, None)]
    )
    docs = documents(
        spark, clean_rows + toxic_rows + EDGE_CASE_DOCUMENTS, "toxic", "id"
    )
    blocklist = learn_blocklist(docs, spark.createDataFrame(labels * 2, LABEL_SCHEMA))
    assert sorted(blocklist.words) == ["qwëy", "zorx"]

    expected_blocked = {
        generate_toxic_text(500): True,
        "zorx zorx zorx": False,
        f"{generate_toxic_text(500)} {generate_text(1, 20_000)}": False,
        "": False,
        None: False,
    }
    result_df = apply_rules(
        documents(spark, list(enumerate(expected_blocked))), [blocklist.rule]
    )
    assert [row.rejected_by == "blocked_words" for row in result_df.collect()] == list(
        expected_blocked.values()
    )


def test_blocklist_threshold_is_calibrated_on_clean_documents(spark):
    texts = (
        [generate_text(n, 60) for n in range(100)]
        + [f"zorx qwëy {generate_text(1, 98)}"]
        + [generate_toxic_text(n) for n in range(101, 111)]
    )
    labels = spark.createDataFrame(
        [(n, int(n > 100)) for n in range(len(texts))], LABEL_SCHEMA
    )
    assert (
        learn_blocklist(documents(spark, list(enumerate(texts))), labels).max_share
        == 0.02
    )


def test_blocklist_is_empty_unless_both_classes_are_labelled(spark):
    docs = documents(spark, [(n, generate_toxic_text(n)) for n in range(9)])
    for labels in ([], [(n, 0) for n in range(9)], [(n, 1) for n in range(9)]):
        assert (
            learn_blocklist(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
            == Blocklist()
        )
    assert filter_by_rules(docs, [Blocklist().rule]).count() == 9


def test_blocklist_rejects_held_out_toxic_documents_in_every_language(spark):
    docs, labels = (
        read_table(spark, get_sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 1
    blocklist = learn_blocklist(docs, labels.where(~is_held_out))
    result_df = apply_rules(
        docs.join(labels.where(is_held_out).where("quality = 1"), "doc_id"),
        [blocklist.rule],
    )
    rejection_rates = (
        result_df.groupBy("lang", "toxic")
        .agg(count("rejected_by") / count("*"))
        .collect()
    )
    assert len(rejection_rates) == 8 and all(
        rate > 0.9 if toxic else rate < 0.005 for _, toxic, rate in rejection_rates
    )


def test_empty_input(spark):
    assert filter_by_rules(documents(spark, [])).collect() == []


def test_query_matches_counts_and_labels_without_python_udfs_or_shuffles(spark):
    result_df = queries.quality_verdicts(spark, get_sample_dir("sf0.01"))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc in read_sample_rows("documents"):
        row, counts = rows_by_id[doc["doc_id"]], compute_expected_counts(doc["text"])
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        label | rows_by_id[label["doc_id"]].asDict()
        for label in read_sample_rows("labels")
    ]
    english_ids = {
        doc["doc_id"] for doc in read_sample_rows("documents") if doc["lang"] == "en"
    }
    assert all(
        row["kept"]
        for row in labelled_rows
        if row["quality"] and not (row["toxic"] or row["base_failed"])
    )
    low_quality_kept_flags = [
        row["kept"] for row in labelled_rows if not row["quality"]
    ]
    assert sum(low_quality_kept_flags) < 0.03 * len(low_quality_kept_flags)
    # The default insult list is English-only, and low-quality documents stay labelled toxic even if no insult remains.
    assert not any(
        row["kept"]
        for row in labelled_rows
        if row["quality"] and row["toxic"] and row["doc_id"] in english_ids
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
