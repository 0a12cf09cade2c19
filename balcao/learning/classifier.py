"""Logistic regression classifier shared by the risk models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from balcao.functions.numeric import tally
from balcao.session import materialize_with_metrics

# Size of the hashed feature vector. Feature hashing needs no pass over the data and handles unseen values.
NUM_HASH_FEATURES = 4_096
# L2 penalty, divided by the example count: it shrinks coefficients of rare values and weakens as the data grows.
REGULARIZATION_STRENGTH = 3.0
# Round probabilities for reproducibility, since further digits depend on task completion order.
DECIMALS = 7


def with_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, Column],
    label: str,
) -> DataFrame:
    """Fit a 0/1 ``label`` on ``training_df`` and add its predicted probability to ``scoring_df`` as ``probabilidade``.

    String and boolean features are categorical; numeric features should have low cardinality. Identical
    examples are aggregated into one weighted row, so the solver does not iterate over the full dataset.
    """
    inputs = {f"_{name}": value for name, value in features.items()}
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=list(inputs), outputCol="features"
    )
    examples, counts = materialize_with_metrics(
        training_df.withColumns(inputs).groupBy(*inputs, label).count(),
        all=tally("count"),
        positive=tally("count", col(label) == 1),
    )
    if counts["positive"] in (0, counts["all"]):
        return scoring_df.withColumn(
            "probabilidade", lit((counts["positive"] + 1) / (counts["all"] + 2))
        )
    regression = LogisticRegression(
        labelCol=label,
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH / counts["all"],
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(examples))
    predictions = model.transform(hasher.transform(scoring_df.withColumns(inputs)))
    probability = F.round(vector_to_array(col("probability"))[1], DECIMALS)
    return predictions.select(*scoring_df.columns, probability.alias("probabilidade"))
