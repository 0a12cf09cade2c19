import re
import string
from random import Random

from tokenizers.models import WordPiece

from balcao.llm import queries
from balcao.llm.bpe import get_tokenizer_path
from balcao.llm.wordpiece import PieceCounter, count_tokens, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_dir

VOCABULARY = read_vocabulary(get_tokenizer_path(queries.WORD_PIECE_FILE))


def build_reference_model(vocabulary: list[str]) -> WordPiece:
    token_ids = {
        token: token_id for token_id, token in enumerate({"[UNK]", *vocabulary})
    }
    return WordPiece(token_ids, unk_token="[UNK]", max_input_chars_per_word=10**6)


def compute_reference_counts(texts: list[str | None]) -> list[tuple]:
    model = build_reference_model(VOCABULARY)
    punctuation = re.escape(string.punctuation)
    counts = []
    for text in texts:
        words = re.findall(
            rf"[{punctuation}]|[^{punctuation}\x20\x09-\x0D]+", text or ""
        )
        tokens = [token.value for word in words for token in model.tokenize(word)]
        counts.append((len(words), len(tokens), tokens.count("[UNK]")))
    return counts


def test_matching_is_greedy_without_backtracking():
    counter = PieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz", "ax", "##xy"])
    words = [b"abcdz", b"abcdx", b"abcdy", b"abcd", b"axy", b"b", b""]
    assert [counter.count(word) for word in words] == [4, 1, 3, 0, 0, 0, 0]


def test_counts_match_reference_tokenizer_on_random_vocabularies():
    rng = Random(0)
    for _ in range(200):
        subwords = (
            "".join(rng.choices("abéè", k=rng.randint(1, 4))) for _ in range(40)
        )
        vocabulary = [rng.choice(["", "##"]) + subword for subword in subwords]
        counter, model = PieceCounter(vocabulary), build_reference_model(vocabulary)
        for word in (
            "".join(rng.choices("abéè", k=rng.randint(1, 14))) for _ in range(40)
        ):
            assert counter.count(word.encode()) == sum(
                token.value != "[UNK]" for token in model.tokenize(word)
            )


def test_long_word_with_repeated_partial_matches():
    assert (
        PieceCounter(["a", "##a", "##" + "a" * 5_000 + "b"]).count(b"a" * 500_000)
        == 500_000
    )


def test_edge_cases_match_reference_tokenizer(spark):
    rows = [(1, generate_text(1, 50_000)), (2, "##ing a##b"), *EDGE_CASE_DOCUMENTS]
    counts_df = count_tokens(documents(spark, rows, "n_words"), VOCABULARY).select(
        "n_words", "n_tokens", "n_unknown"
    )
    assert counts_df.collect() == compute_reference_counts([text for _, text in rows])


def test_plain_text_vocabulary_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n", encoding="utf-8")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    assert count_tokens(documents(spark, [(1, "unable, un")]), vocabulary).first()[
        2:
    ] == (3, 4, 1)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_query_matches_reference_tokenizer(spark):
    docs = read_sample_rows("documents", "sf0.001")
    expected = [
        (doc["doc_id"], *counts)
        for doc, counts in zip(
            docs, compute_reference_counts([doc["text"] for doc in docs])
        )
    ]
    assert sorted(
        queries.word_piece_counts(spark, get_sample_dir("sf0.001")).collect()
    ) == sorted(expected)
