"""Classify items by sport from their titles, using editorial tags as training labels."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.text import distinct_words
from grandstand.models.hierarchy import filter_closure_by_level, roll_up
from grandstand.models.star import Star
from grandstand.models.tags import EDITORIAL
from grandstand.operators.frames import collect_distinct_values
from grandstand.scratch import materialize

HOLDOUT_DAYS = 14
N_HASH_FEATURES = 1 << 16

# Far below the default of 1, which would dominate the counts with so many empty hash buckets.
SMOOTHING = 0.05


def editorial_sports(star: Star) -> DataFrame:
    """Return the sport label for each item whose editorial tags roll up to exactly one sport."""
    sport_closure = filter_closure_by_level(star.closure, star.categories, "sport")
    return (
        roll_up(star.tags.filter(F.col("source") == EDITORIAL), sport_closure)
        .groupBy("content_id")
        .agg(
            F.min("category_id").alias("editorial_sport_id"),
            F.max("category_id").alias("last"),
        )
        .filter(F.col("editorial_sport_id") == F.col("last"))
        .drop("last")
    )


def tag_sports(star: Star) -> DataFrame:
    """Predict each item's sport with naive Bayes over the words in its full title.

    Items published in the last two weeks are held out of training to evaluate accuracy.
    """
    latest_publish_ts = star.content.agg(F.max("publish_ts")).scalar()
    items = materialize(
        star.content.join(editorial_sports(star), "content_id", "left").select(
            "content_id",
            "editorial_sport_id",
            (F.datediff(latest_publish_ts, "publish_ts") < HOLDOUT_DAYS).alias(
                "held_out"
            ),
            distinct_words("content_title").alias("words"),
        )
    )
    is_training_row = F.isnotnull("editorial_sport_id") & ~F.col("held_out")
    sport_ids = collect_distinct_values(
        items.filter(is_training_row), "editorial_sport_id"
    )
    predicted_sport = confidence = F.lit(None)
    if sport_ids:
        sport_id_array = F.lit(sport_ids).cast("array<bigint>")
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=N_HASH_FEATURES
        )
        items = hashing_tf.transform(items)
        label = F.array_position(sport_id_array, F.col("editorial_sport_id")) - 1
        model = NaiveBayes(smoothing=SMOOTHING).fit(
            items.filter(is_training_row).withColumn("label", label)
        )
        items = model.transform(items)
        predicted_sport = sport_id_array[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array("probability"))
    return items.select(
        "content_id",
        "editorial_sport_id",
        "held_out",
        predicted_sport.cast("bigint").alias("predicted_sport_id"),
        confidence.cast("double").alias("confidence"),
    )
