"""K-means customer segmentation on recency, frequency and monetary value."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from balcao.session import materialize_with_metrics, run_concurrently

MEASURES = ("dias", "pedidos", "receita")
FEATURE_COLUMNS = tuple(f"_{name}" for name in MEASURES)

# K-means can converge to a poor local optimum (e.g. around an outlier), so keep the best of several initialisations.
NUM_INITIALIZATIONS = 4


def with_segments(measures: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segmento`` by running k-means on the standardised log measures, numbering clusters by ascending spend.

    Customers with identical features are aggregated into one training row, weighted by their count.
    """
    log_measures = {name: log1p(greatest(name, lit(0))) for name in MEASURES}
    moments = {
        name: array(avg(value), stddev_pop(value))
        for name, value in log_measures.items()
    }
    customers, metrics = materialize_with_metrics(measures, **moments)
    scaled_features = {}
    for name, feature_col in zip(MEASURES, FEATURE_COLUMNS, strict=True):
        mean, stddev = metrics[name]
        scaled_features[feature_col] = (
            (log_measures[name] - mean) / stddev if stddev else lit(0.0)
        )
    points = customers.withColumns(scaled_features)

    weighted_points, metrics = materialize_with_metrics(
        points.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("weight")),
        count=count("*"),
    )
    distinct_count = metrics["count"]
    if distinct_count < 2:
        return customers.withColumn("segmento", lit(0))

    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    fit_tasks = (
        partial(
            _fit_kmeans,
            assembler.transform(weighted_points),
            min(num_segments, distinct_count),
            seed,
        )
        for seed in range(NUM_INITIALIZATIONS)
    )
    model = min(
        run_concurrently(measures.sparkSession, fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster][::-1])
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(assembler.transform(points)).select(
        *measures.columns, segment.alias("segmento")
    )


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    return KMeans(
        k=num_segments,
        weightCol="weight",
        seed=seed,
        initSteps=num_segments,
        maxIter=60,
        tol=5e-3,
    ).fit(points)
