"""Segment users by engagement behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.models.fact import is_completed
from grandstand.scratch import materialize

SEED = 7


def segment_audience(events: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster users with k-means on event volume and shares of watch, live and completed events.

    The four features are standardised first so that they carry equal weight.
    """
    share_conditions = {
        "watch_share": F.col("event_type") == "watch",
        "live_share": F.col("live_game_flag") > 0,
        "completed_share": is_completed(),
    }
    user_stats = materialize(
        events.groupBy("user_id").agg(
            F.count("*").alias("event_count"),
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in share_conditions.items()
            ),
        )
    )
    features = [F.log("event_count"), *map(F.col, share_conditions)]
    n_users, *feature_stats = user_stats.agg(
        F.count("*"),
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features),
    ).first()
    if not n_users:
        return user_stats.withColumn("segment", F.lit(0))
    standardised = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    user_vectors = user_stats.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=n_segments, seed=SEED, tol=0.01, maxIter=50, solver="row").fit(
        user_vectors
    )
    return (
        model.transform(user_vectors)
        .withColumnRenamed("prediction", "segment")
        .drop("features")
    )
