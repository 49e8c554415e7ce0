"""Feature engineering and model fitting utilities shared by the prediction jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, lit, log1p, zeroifnull

TRAINING_CUTOFF = datetime(2022, 4, 1)


def features(*columns: Column) -> Column:
    """Assemble columns into a feature vector, replacing nulls with zero."""
    return array_to_vector(
        array(*[zeroifnull(column.cast("double")) for column in columns])
    )


def log_amount(value: Column) -> Column:
    """Apply log1p to reduce skew for linear models. Negative and null values map to 0."""
    return log1p(greatest(value, lit(0.0)))


def with_probability(
    training_df: DataFrame, scoring_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Fit a logistic regression on ``features`` and add the predicted probability to ``scoring_df``.

    Falls back to the Laplace-smoothed positive rate unless the training data contains both classes.
    """
    examples = training_df.select(
        "features", col(label_col).cast("double").alias("label")
    ).dropna()
    total, positives = examples.agg(count("*"), zeroifnull(F.sum("label"))).first()
    if positives in (0, total):
        return scoring_df.withColumn(output_col, lit((positives + 1) / (total + 2)))
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(examples)
    return model.transform(scoring_df).withColumn(
        output_col, vector_to_array("probability")[1]
    )
