"""Shared training utilities: a time-based holdout split and a binary classifier."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.scratch import materialize


def get_holdout_start_date(events: DataFrame, holdout_days: int) -> Column:
    """Return the start of the `holdout_days` days ending at the latest event, as a date literal."""
    latest_date = events.agg(F.max("event_date")).first()[0]
    return F.date_sub(F.lit(latest_date).cast("date"), holdout_days - 1)


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its probability as an expression over the features.

    Scoring then needs only column arithmetic. If either class is missing from the training data,
    skip fitting and return the smoothed base rate.
    """
    features = [feature.cast("double") for feature in features]
    training_data = materialize(
        examples.select(
            F.array(*features).alias("features"), label.cast("double").alias("label")
        )
    )
    n_examples, n_positives = training_data.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if n_positives in (0, n_examples):
        return F.lit((n_positives + 1) / (n_examples + 2))
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (w * x for w, x in zip(weights, features, strict=True)), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
