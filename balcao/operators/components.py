"""Connected components, for grouping values that are linked directly or transitively.

Alternates large-star and small-star steps, following Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations
is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least

from balcao.files import ScratchFolder
from balcao.operators.joins import lookup_join
from balcao.session import materialize


def build_edges(df: DataFrame, node_col: str, shared_col: str) -> DataFrame:
    """Build (``node``, ``parent``) edges between nodes with the same non-null value in ``shared_col``.

    Each node is linked only to the smallest node with that value, which is enough to connect them all.
    """
    pairs = df.where(col(node_col).isNotNull() & col(shared_col).isNotNull()).select(
        shared_col, node_col
    )
    node_ranges = pairs.groupBy(shared_col).agg(
        F.min(node_col).alias("parent"), F.max(node_col).alias("_last")
    )
    parents = node_ranges.where(col("parent") != col("_last")).drop("_last")
    return lookup_join(pairs, parents, [shared_col], "inner").select(
        col(node_col).alias("node"), "parent"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    spark = edges.sparkSession
    oriented_edges = edges.where(col("node") != col("parent")).select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = materialize(oriented_edges.distinct())
    previous_folder = None
    while True:
        # Writing to Parquet truncates the lineage and, unlike a checkpoint, also resets the size estimates,
        # which would otherwise multiply with every join.
        folder = ScratchFolder(spark, "components")
        updated_edges = _small_star(_large_star(edges))
        updated_edges.write.parquet(folder.path)
        edges = spark.read.schema(updated_edges.schema).parquet(folder.path)
        if previous_folder:
            previous_folder.discard()
        if edges.where("moved").isEmpty():
            return edges.selectExpr("node", "parent AS root")
        previous_folder = folder


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(smallest, parent) AS parent", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    updated_edges = lookup_join(edges, _get_min_parents(edges), ["node"]).selectExpr(
        "if(parent = smallest, node, parent) AS node",
        "smallest AS parent",
        "moved OR parent != smallest AS moved",
    )
    return updated_edges.groupBy("node", "parent").agg(bool_or("moved").alias("moved"))
