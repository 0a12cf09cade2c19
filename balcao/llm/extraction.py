"""Extract the main text of web pages using a decision tree trained on labelled text blocks."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, when

from balcao.llm.blocks import flatten
from balcao.llm.example_pages import MAIN_WORD, generate_example_pages
from balcao.llm.tasks import to_valid_text, unique_column_name, with_computed_columns
from balcao.session import new_scratch_path

_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "features": pa.list_(pa.float64())})
)


@dataclass(frozen=True)
class Split:
    """A decision tree node: values <= ``threshold`` go to ``low``, others to ``high``. Leaves are boolean predictions."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def with_blocks(
    pages_df: DataFrame, html_col: str = "html", blocks_col: str = "blocks"
) -> DataFrame:
    """Add each page's visible blocks in order, as ``text`` and ``features``; see :mod:`balcao.llm.blocks`."""

    def parse_blocks(batch: pa.Array) -> dict[str, pa.Array]:
        return {blocks_col: pa.array(map(flatten, batch.to_pylist()), _BLOCKS_TYPE)}

    schema = f"{blocks_col} array<struct<text: string, features: array<double>>>"
    return with_computed_columns(
        pages_df, partial(map, parse_blocks), to_valid_text(html_col), schema
    )


def build_example_blocks(spark: SparkSession) -> DataFrame:
    """Build the default training set of labelled blocks from :mod:`balcao.llm.example_pages`."""
    blocks = [block for page in generate_example_pages() for block in flatten(page)]
    features = pa.array([features for _, features in blocks], pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table(
            {"features": features, "is_main": [MAIN_WORD in text for text, _ in blocks]}
        )
    )


def train_block_tree(
    labelled_df: DataFrame, max_depth: int = 6, min_leaf_blocks: int = 5
) -> Split | bool:
    """Train a decision tree on ``features`` and the boolean label ``is_main``, dropping rows where either is null."""
    train_df = labelled_df.select("features", "is_main").dropna()
    if train_df.isEmpty():
        raise ValueError("There are no labelled blocks to learn from.")
    train_df = train_df.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("is_main").cast("double"),
        }
    )
    model = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks, seed=0
    ).fit(train_df)
    # PySpark has no public API for tree nodes, so read them from the saved model.
    path = new_scratch_path(labelled_df.sparkSession, "block-tree")
    model.save(path)
    nodes = {
        node.id: node
        for node in labelled_df.sparkSession.read.parquet(f"{path}/data").collect()
    }

    def build_subtree(node_id: int) -> Split | bool:
        node = nodes[node_id]
        if node.leftChild < 0:
            return bool(node.prediction)
        feature, (threshold,) = (
            node["split"].featureIndex,
            node["split"].leftCategoriesOrThreshold,
        )
        return Split(
            feature,
            threshold,
            build_subtree(node.leftChild),
            build_subtree(node.rightChild),
        )

    return build_subtree(0)


def extract_main_text(
    pages_df: DataFrame, tree: Split | bool, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column of the blocks ``tree`` classifies as main content, in page order, joined by blank lines.

    Character references are decoded, and whitespace within a block, including newlines, is collapsed to one space.
    Malformed HTML is parsed on a best-effort basis. Null, empty and boilerplate-only pages give an empty string. The
    tree is evaluated as a column expression over each page's blocks, so there is no shuffle and every row, including
    duplicates, is processed independently. Empty input gives empty output, and an existing ``text`` column is replaced.
    """
    blocks_col = unique_column_name(pages_df, "blocks")
    main_blocks = F.filter(
        blocks_col, lambda block: _tree_to_column(tree, block["features"])
    )
    return (
        with_blocks(pages_df, html_col, blocks_col)
        .withColumn("text", array_join(main_blocks["text"], "\n\n"))
        .drop(blocks_col)
    )


def _tree_to_column(tree: Split | bool, features: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    low = _tree_to_column(tree.low, features)
    high = _tree_to_column(tree.high, features)
    return when(features[tree.feature] <= tree.threshold, low).otherwise(high)
