"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark functions."""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from balcao.llm.tables import stored
from balcao.llm.tasks import to_valid_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

# Common English insults. For other languages, learn a blocklist from labelled documents.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "clown",
        "cretin",
        "disgusting",
        "dumbass",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
    ),
    *("moron", "pathetic", "scum", "scumbag", "stupid", "trash", "worthless"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def _count_characters(char_class: str) -> Callable[[Column], Column]:
    return lambda text: length(text) - length(
        regexp_replace(text, f"[{char_class}]+", "")
    )


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace with spaces.

    A literal replace and split is several times faster than matching ``WORD_PATTERN``.
    """
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return text


def _words(text: Column) -> Column:
    return array_remove(split(_normalize_whitespace(text), " "), "")


def count_words(text: Column) -> Column:
    """Count the words in ``text``, as defined by ``WORD_PATTERN``."""
    return size(_words(text))


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any window of ``REPEAT_WINDOW`` words that occurs more than once in the text."""

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    # Sorting integers is cheap, so only windows with duplicate hashes are compared as text.
    candidates = _filter_to_duplicates(
        _hash_windows(words), lambda window: shiftright(window, 32)
    )
    starts = transform(
        candidates, lambda window: window.bitwiseAND(2**31 - 1).cast("int")
    )
    duplicates = _filter_to_duplicates(
        transform(starts, build_window), lambda window: window["words"]
    )
    return _let(sort_array(duplicates["start"]), count_covered_words)


def _hash_windows(words: Column) -> Column:
    """Encode each window as a bigint: a hash of its two halves in the upper 32 bits, its start in the lower 32."""

    def hash_pairs(width: int, ngrams: Column) -> Column:
        return zip_with(
            ngrams,
            F.slice(ngrams, width + 1, size(ngrams)),
            lambda x, y: xxhash64(x, y),
        )

    def encode_windows(halves: Column) -> Column:
        prefixes = F.slice(
            halves, 1, greatest(size(halves) - (REPEAT_WINDOW - 1), lit(0))
        )
        return transform(
            prefixes,
            lambda half, i: shiftleft(xxhash64(half, get(halves, i + 4)), 32) + i,
        )

    return _let(_let(hash_pairs(1, words), partial(hash_pairs, 2)), encode_windows)


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort primarily by ``key``."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(get(ordered, i - 1)))
            | (key(item) == key(get(ordered, i + 1))),
        )

    return _let(sort_array(items), keep_adjacent_duplicates)


MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "n_words": count_words,
    "word_chars": lambda text: length(replace(_normalize_whitespace(text), lit(" "))),
    "n_symbols": _count_characters("#*$%&|<>"),
    "n_capitals": _count_characters(r"\p{Lu}"),
    "n_digits": _count_characters("0-9"),
    "n_insults": lambda text: regexp_count(
        concat(lit(" "), text), lit(rf"\s(?i:{'|'.join(INSULTS)})\b")
    ),
    "n_lines": lambda text: size(_lines(text)),
    "n_dup_lines": lambda text: _let(
        _lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_repeat_words": lambda text: _let(_words(text), _count_repeated_words),
}


@dataclass(frozen=True)
class Measures:
    """Inputs to a rule: the ``text`` and any of ``MEASURES`` by name, computed only if the rule is evaluated."""

    text: Column
    columns: Sequence[str] = ()

    def __getitem__(self, name: str) -> Column:
        return (
            col(name)
            if name in self.columns
            else MEASURES[name](self.text).cast("bigint")
        )

    def exceeds(self, numerator: str, percent: float, denominator: str) -> Column:
        """Check whether ``numerator`` exceeds ``percent`` percent of ``denominator``.

        The denominator is not computed when the numerator is zero.
        """
        return _let(
            self[numerator],
            lambda count: (count > 0) & (100 * count > percent * self[denominator]),
        )


@dataclass(frozen=True)
class Rule:
    """A named rule that rejects documents for which ``rejects`` is true. A null result counts as a pass."""

    name: str
    rejects: Callable[[Measures], Column]


TOO_SHORT = Rule("too_short", lambda measures: measures["n_words"] < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages",
    lambda measures: measures.exceeds("n_repeat_words", 30, "n_words"),
)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule(
        "repeated_lines",
        lambda measures: measures.exceeds("n_dup_lines", 40, "n_lines"),
    ),
    Rule("symbols", lambda measures: measures.exceeds("n_symbols", 10, "n_words")),
    Rule("shouting", lambda measures: measures.exceeds("n_capitals", 40, "word_chars")),
    Rule("numbers", lambda measures: measures.exceeds("n_digits", 50, "word_chars")),
    Rule("insults", lambda measures: measures.exceeds("n_insults", 0.1, "n_words")),
)


@dataclass(frozen=True)
class Blocklist:
    """Rejects a text in which two or more distinct blocked ``words`` make up over ``max_share`` of the word count."""

    words: tuple[str, ...] = ()
    max_share: float = 0.005

    @property
    def rule(self) -> Rule:
        return Rule(
            "blocked_words", lambda measures: self.share(measures.text) > self.max_share
        )

    def share(self, text: Column) -> Column:
        def compute_ratio(words: Column, matches: Column) -> Column:
            return when(
                size(array_distinct(matches)) > 1, size(matches) / size(words)
            ).otherwise(0.0)

        def compute_blocked_share(words: Column) -> Column:
            return _let(
                F.filter(words, lambda word: word.isin(*self.words)),
                partial(compute_ratio, words),
            )

        return (
            _let(_extract_letter_runs(text), compute_blocked_share)
            if self.words
            else lit(0.0)
        )


def _extract_letter_runs(text: Column) -> Column:
    return array_remove(split(lower(text), r"\P{L}+"), "")


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 10_000,
    max_words: int = 1_000,
    min_documents: int = 4,
    min_lift: float = 15.0,
) -> Blocklist:
    """Learn a blocklist of toxic words, in any language, from a sample of at most ``max_labelled`` documents.

    A word qualifies if it occurs in at least ``min_documents`` toxic documents and is at least ``min_lift`` times as
    frequent in toxic documents as in clean ones. A document counts only if it is the first to use the word in a given
    context (previous and next word), so duplicates and shared passages do not inflate the counts. The top
    ``max_words`` by lift are blocked, and ``max_share`` is raised until at most 0.1% of the sample's clean documents
    are rejected.

    Rows with a null id or label are dropped. An id is toxic if any of its labels is true, and its lexicographically
    greatest text is used. Unless both classes are present, the blocklist is empty and rejects nothing.
    """
    labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("boolean").alias("toxic")
    ).dropna()
    sample = (
        labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_labelled)
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        broadcast(sample), "id"
    )
    examples = stored(
        texts.groupBy("id", "toxic").agg(F.max(to_valid_text("text")).alias("text"))
    )

    counts = stored(_count_first_uses(examples))
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (toxic_total and clean_total):
        return Blocklist()
    lift = col("toxic") / (col("clean") + 1) * (clean_total / toxic_total)
    ranked_words = counts.where(
        (col("toxic") >= min_documents) & (lift >= min_lift)
    ).orderBy(lift.desc(), "word")
    blocklist = Blocklist(tuple(row.word for row in ranked_words.take(max_words)))
    clean_shares = examples.where(~col("toxic")).select(
        blocklist.share(col("text")).alias("share")
    )
    clean_share_p999 = clean_shares.selectExpr(
        "percentile_disc(0.999) WITHIN GROUP (ORDER BY share)"
    ).first()[0]
    return Blocklist(blocklist.words, max(blocklist.max_share, clean_share_p999))


def _count_first_uses(examples: DataFrame) -> DataFrame:
    """Count, per word, the ``toxic`` and ``clean`` documents that are first in their class to use it in a context."""

    def add_contexts(words: Column) -> Column:
        def build_occurrence(word: Column, i: Column) -> Column:
            return struct(
                word.alias("word"),
                F.hash(get(words, i - 1), get(words, i + 1)).alias("context"),
            )

        return transform(words, build_occurrence)

    uses = examples.select(
        "id",
        "toxic",
        inline_outer(_let(_extract_letter_runs(col("text")), add_contexts)),
    ).dropna()
    first_uses = (
        uses.groupBy("word", "toxic", "context")
        .agg(F.min("id"))
        .drop("context")
        .distinct()
    )
    return first_uses.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    text_col: str = "text",
    measures: Sequence[str] = (),
) -> DataFrame:
    """Add ``rejected_by``: the name of the first rule to reject the document, or null. Later rules are not evaluated.

    The named ``measures`` are added as columns for every document and reused by the rules. Null text is treated as
    empty. Each row is evaluated independently on its full text, empty input yields empty output, and existing
    columns with the same names are overwritten.
    """
    text = to_valid_text(text_col)
    with_measures = docs.withColumns({name: Measures(text)[name] for name in measures})
    rejection_reasons = (
        when(rule.rejects(Measures(text, measures)), rule.name) for rule in rules
    )
    return with_measures.withColumn(
        "rejected_by", coalesce(*rejection_reasons, lit(None).cast("string"))
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Return the documents that pass all rules, evaluated in order of cost efficiency. Columns are unchanged."""
    checks = (
        when(rule.rejects(Measures(to_valid_text(text_col))), False)
        for rule in order_rules(docs, rules, text_col)
    )
    return docs.where(coalesce(*checks, lit(True)))


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    sample_size: int = 2_000,
) -> list[Rule]:
    """Sort ``rules`` by descending rejections per second, measured on about ``sample_size`` documents.

    The order affects the cost of the cascade and which rule is reported, but never whether a document is kept.
    """
    fraction = min(1.0, sample_size / max(1, docs.count()))
    sample = stored(
        docs.sample(fraction, seed=0)
        .select(to_valid_text(text_col).alias("text"))
        .repartition(1)
    )
    predicates = [
        coalesce(rule.rejects(Measures(col("text"))), lit(False)) for rule in rules
    ]
    outcomes = sample.groupBy(array(*predicates).alias("rejected")).count().collect()
    scan_seconds = min(_time_rule(sample, col("text") == "") for _ in range(2))
    costs = [
        max(_time_rule(sample, predicate) - scan_seconds, scan_seconds / 10)
        for predicate in predicates
    ]
    return [rules[i] for i in order_by_cost_efficiency(costs, outcomes)]


def _time_rule(sample: DataFrame, predicate: Column) -> float:
    start_time = time.perf_counter()
    sample.select(predicate).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start_time


def order_by_cost_efficiency(
    costs: Sequence[float], outcomes: Sequence[tuple[Sequence[bool], int]]
) -> list[int]:
    """Return rule indices in evaluation order, given rule costs and document counts per combination of rejections.

    Rules overlap, so each step greedily picks the rule that rejects the most remaining documents per unit cost.
    """
    order = []
    remaining = sorted(range(len(costs)), key=lambda i: costs[i])
    while remaining:
        best = max(
            remaining,
            key=lambda i: sum(count for rejected, count in outcomes if rejected[i])
            / costs[i],
        )
        outcomes = [
            (rejected, count) for rejected, count in outcomes if not rejected[best]
        ]
        remaining.remove(best)
        order.append(best)
    return order
