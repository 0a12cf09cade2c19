import html
import re
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from balcao.llm import queries
from balcao.llm.blocks import FEATURES, flatten
from balcao.llm.extraction import (
    build_example_blocks,
    extract_main_text,
    train_block_tree,
)
from tests.llm.corpora import generate_text, read_sample_rows
from tests.support import get_sample_dir

# Synthetic pages with layouts that are not in the decision tree's training data.
FIRST = generate_text(1, 80)
SECOND = generate_text(2, 60)
CHATTER = generate_text(3, 30)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><h2>Next</h2><p>Yes.<p>{SECOND}</p>"
EXPECTED_TEXT = f"A title\n\n{FIRST}\n\nNext\n\nYes.\n\n{SECOND}"
MENU_HTML = (
    "<a href='/a'>Home</a> | <a href='/b'>World news</a> | <a href='/c'>About us</a>"
)
EXTRACTION_CASES = [
    (None, ""),
    ("", ""),
    (f"<nav>{MENU_HTML}</nav><footer>{CHATTER}</footer>", ""),
    (FIRST, FIRST),
    (
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>Copyright 2020 someone</div>",
        EXPECTED_TEXT,
    ),
    (
        f"<div><div>{CHATTER}</div><div>{ARTICLE_HTML}</div><div><p>{CHATTER}<p>{CHATTER}</div></div>",
        EXPECTED_TEXT,
    ),
    (
        f"<body class='sidebar-left'><form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
        EXPECTED_TEXT,
    ),
    (
        f"<div role='alert'>{CHATTER}</div><main>{ARTICLE_HTML}<ol class='commentList'><li>{CHATTER * 20}</ol></main>",
        EXPECTED_TEXT,
    ),
    (
        f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML}<footer>{CHATTER}</footer></article><aside>{CHATTER}",
        EXPECTED_TEXT,
    ),
    (
        f"<article>{ARTICLE_HTML}<form><p>{CHATTER}<button>Send</button></form></article><div><p>{CHATTER * 20}</div>",
        EXPECTED_TEXT,
    ),
    (
        f"<title>x</title><article>{ARTICLE_HTML}<script>a='<p>b</p>'</script><!-- <p>c</p> --><p hidden>d</p>",
        EXPECTED_TEXT,
    ),
    (
        "<article><h1>Caf&eacute; &amp;amp;\n &#x1F600;</h1>"
        "<p>a<b>b</b>c<br>d <svg><text>no</text></svg>\t&lt;e&gt; 1 < 2",
        "Café &amp; 😀\n\nabc d <e> 1 < 2",
    ),
    ("<div>" * 5_000 + ARTICLE_HTML + "</span>" * 5_000, EXPECTED_TEXT),
    (
        f"<article><h1>Long</h1>{f'<p>{FIRST}' * 3_000}</article>",
        "\n\n".join(["Long", *[FIRST] * 3_000]),
    ),
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(build_example_blocks(spark))


def test_block_features_include_own_and_adjacent_word_count_and_link_density():
    _, (text, features), _ = flatten(
        "<li><a href='/'>one two</a><p>a b <a href='/'>c</a> d<div>x y z</div>"
    )
    assert text == "a b c d"
    assert features[: FEATURES.index("is_heading")] == [4, 0.25, 2, 1, 3, 0]


@pytest.mark.parametrize("junk", ["<a ", "<!--", '<p a="', "</", "<![", "<script "])
def test_flatten_ignores_long_trailing_malformed_markup(junk):
    assert [text for text, _ in flatten("<p>text" + junk * 200_000)] == ["text"]


def test_flatten_handles_fuzzed_markup():
    rng = Random(0)
    fragments = "< > </ <![ <? <!-- --> p = ' &# ; <h1> </h1> <p> <svg> <article> <form> <li> <td> /> </b>".split()
    for _ in range(3_000):
        page = "".join(rng.choices([*fragments, " ", "<b hidden>", "9" * 5_000], k=12))
        assert all(
            text and len(features) == len(FEATURES) for text, features in flatten(page)
        )


def test_extracts_main_text_from_unseen_layouts_and_edge_cases(spark, tree):
    pages = spark.createDataFrame(EXTRACTION_CASES * 2, "html string, expected string")
    actual = extract_main_text(
        pages.withColumns({"text": lit(1), "_blocks": lit(2)}), tree
    ).collect()
    assert [(row.text, row["_blocks"]) for row in actual] == [
        (expected, 2) for _, expected in EXTRACTION_CASES * 2
    ]


def test_training_labels_determine_extracted_blocks(spark):
    training_df = build_example_blocks(spark).withColumn(
        "is_main", col("features")[FEATURES.index("is_heading")] == 1
    )
    pages = spark.createDataFrame([(ARTICLE_HTML,)], "html string")
    assert (
        extract_main_text(pages, train_block_tree(training_df)).first().text
        == "A title\n\nNext"
    )


def test_empty_inputs(spark, tree):
    assert (
        extract_main_text(spark.createDataFrame([], "html string"), tree).collect()
        == []
    )
    with pytest.raises(ValueError, match="no labelled blocks"):
        train_block_tree(build_example_blocks(spark).withColumn("is_main", lit(None)))


def test_query_extracts_articles_from_sample_pages(spark):
    expected = []
    for page in read_sample_rows("pages", "sf0.1"):
        fragments = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        queries.page_main_text(spark, get_sample_dir("sf0.1")).collect()
    ) == sorted(expected)
