"""Feedback jobs: joins, summaries, sentiment, clustering and intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealpath.operators import feedback as ops
from mealpath.operators import learned_sentiment as learned
from mealpath.session import run_dir, shared_dir
from mealpath.sources.sinks import matching_paths, publish, published_version, read_published
from mealpath.sources.tables import table, table_by


def _feedback(spark, root):
    return table(spark, root, "feedback")


def _joined(spark, root):
    o = table_by(spark, root, "food_orders", "order_id",
                 ["order_id", "total_price", "delivery_location", "order_time"])
    return ops.feedback_with_orders(_feedback(spark, root), o)


def feedback_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Feedback rows with their order's total, location and time."""
    return _joined(spark, root)


FEEDBACK_WITH_ORDERS_SQL = """SELECT f.feedback_id, f.order_id, f.rating, f.comment, o.total_price, o.delivery_location,
       o.order_time FROM feedback f JOIN (SELECT DISTINCT * FROM food_orders) o USING (order_id)"""


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count per rating and the overall mean rating."""
    return ops.rating_summary(_feedback(spark, root))


RATING_SUMMARY_SQL = """SELECT rating, count(*) AS feedback_count,
       (SELECT avg(rating) FROM feedback WHERE rating IS NOT NULL) AS mean_rating
FROM feedback WHERE rating IS NOT NULL GROUP BY rating"""


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Polarity in [-1, 1] per feedback comment."""
    return ops.score_sentiment(_feedback(spark, root)).select("feedback_id", "rating", "comment", "polarity")


def sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative and neutral comment counts."""
    return ops.sentiment_counts(ops.score_sentiment(_feedback(spark, root)))


def sentiment_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Polarity distribution over twenty bins."""
    return ops.sentiment_histogram(ops.score_sentiment(_feedback(spark, root)))


def sentiment_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean polarity per rating."""
    return ops.sentiment_by_rating(ops.score_sentiment(_feedback(spark, root)))


def feedback_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment classes with their counts, mean rating and mean polarity."""
    return ops.feedback_sentiment_report(ops.score_sentiment(_feedback(spark, root)))


def standardize_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of rating and polarity for rated feedback of known orders."""
    return ops.standardized_feedback(_joined(spark, root)).select(
        "feedback_id", "order_id", "rating", "polarity", "rating_z", "polarity_z")


def _standardized_checkpoint(spark, root):
    # The fit reads the standardized rows several times; a reliable checkpoint
    # cuts the lineage and survives lost executors.
    shared_dir(spark)
    return ops.standardized_feedback(_joined(spark, root)).checkpoint()


def cluster_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Two-cluster k-means on standardized rating and polarity."""
    clustered = ops.cluster_feedback(_standardized_checkpoint(spark, root))
    return clustered.select("feedback_id", "order_id", "rating", "polarity", "rating_z", "polarity_z",
                            F.col("cluster").cast("int").alias("cluster"), "is_anomalous")


def feedback_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the anomalous cluster with rule labels."""
    return ops.feedback_anomalies(ops.cluster_feedback(_standardized_checkpoint(spark, root)))


def ingest_feedback(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accept rated submissions of known orders and append them to the feedback table under ``out``."""
    orders = table_by(spark, root, "food_orders", "order_id", ["order_id", "customer_id"])
    feedback = _feedback(spark, root)
    outcome = ops.ingest_feedback(feedback, orders)
    out = out or run_dir(spark, "ingest_feedback")
    outcome.write.mode("overwrite").parquet(f"{out}/outcomes")
    written = spark.read.parquet(f"{out}/outcomes")
    accepted = written.where(F.col("outcome") == "accepted").select(*feedback.columns)
    if matching_paths(spark, f"{out}/feedback/_SUCCESS"):  # what an earlier run has added stays, and isn't added twice
        known = spark.read.schema(accepted.schema).parquet(f"{out}/feedback").select("feedback_id")
        accepted = accepted.join(known, "feedback_id", "left_anti").select(*feedback.columns)
    accepted.write.mode("append").parquet(f"{out}/feedback")
    written.where(F.col("outcome") != "accepted").write.mode("overwrite").parquet(f"{out}/rejected")
    return written.select("feedback_id", "outcome", "customer_id")


INGEST_FEEDBACK_SQL = """SELECT f.feedback_id,
  CASE WHEN f.rating IS NULL THEN 'no_rating' WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'accepted' END
    AS outcome,
  CASE WHEN f.rating IS NOT NULL AND o.order_id IS NOT NULL THEN o.customer_id END AS customer_id
FROM feedback f LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM food_orders) o USING (order_id)"""


def learned_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Polarity per comment by word weights learned from ratings; comments marked ``held_out`` taught nothing.

    The weights are written too, so that later comments can be scored by them.
    """
    out = out or run_dir(spark, "learned_sentiment")
    rows = _feedback(spark, root).select("feedback_id", "rating", "comment").withColumn("held_out", learned.held_out())
    publish(spark, {"weights": learned.term_weights(rows.where("NOT held_out"))}, out, str(int(published_version(spark, out) or 0) + 1))
    return learned.learned_polarity(rows, read_published(spark, out, "weights")).select("feedback_id", "rating", "held_out", "polarity")
