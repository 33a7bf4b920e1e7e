import pytest
from pyspark.sql import functions as F

from mealpath.operators import feedback as fops
from mealpath.plans import feedback
from tests.compare import assert_matches_sql

CASES = [
    ("feedback_with_orders", feedback.feedback_with_orders, feedback.FEEDBACK_WITH_ORDERS_SQL),
    ("rating_summary", feedback.rating_summary, feedback.RATING_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, sql):
    assert_matches_sql(job(spark, root), duck, sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, odd_duck, name, job, sql):
    assert_matches_sql(job(spark, odd_root), odd_duck, sql, name)


def test_ingest_feedback(spark, root, duck, tmp_path):
    got = feedback.ingest_feedback(spark, root, str(tmp_path / "fb"))
    assert_matches_sql(got, duck, feedback.INGEST_FEEDBACK_SQL, "ingest_feedback")
    written = spark.read.parquet(str(tmp_path / "fb" / "feedback")).count()
    assert written == got.where(F.col("outcome") == "accepted").count()


def _score(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, comment STRING")
    return [r["polarity"] for r in fops.score_sentiment(df).orderBy("id").collect()]


def test_polarity_rules(spark):
    # made-up review phrases for the test
    got = _score(spark, ["good", "really good", "not good", "good and bad", None, "", "   ",
                         "the rider came", "GOOD", "worst worst worst extremely terrible", "very 👍"])
    assert got[0] == pytest.approx(0.7)
    assert got[1] == pytest.approx(0.91)
    assert got[2] == pytest.approx(-0.35)
    assert got[3] == pytest.approx(0.0)
    assert got[4:8] == [0.0, 0.0, 0.0, 0.0]
    assert got[8] == pytest.approx(0.7)
    assert got[9] == -1.0
    assert got[10] == pytest.approx(0.65)


def test_sentiment_counts_sum_to_rows(spark, root):
    counts = {r["sentiment"]: r["comments"] for r in feedback.sentiment_counts(spark, root).collect()}
    assert set(counts) == {"Positive", "Negative", "Neutral"}
    assert sum(counts.values()) == spark.read.parquet(f"{root}/feedback.parquet").count()


def test_histogram_has_twenty_bins_and_all_rows(spark, root):
    h = feedback.sentiment_histogram(spark, root).orderBy("bin").collect()
    assert [r["bin"] for r in h] == list(range(1, 21))
    assert sum(r["comments"] for r in h) == spark.read.parquet(f"{root}/feedback.parquet").count()


def test_extreme_polarity_lands_in_edge_bins(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (0.0,)], "polarity DOUBLE")
    h = {r["bin"]: r["comments"] for r in fops.sentiment_histogram(df).collect()}
    assert h[1] == 1 and h[20] == 1 and h[11] == 1


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a DOUBLE, b DOUBLE")
    z = {r["a"]: (r["a_z"], r["b_z"]) for r in fops.standardize(df, ["a", "b"]).collect()}
    assert z == {1.0: (-1.0, 0.0), 3.0: (1.0, 0.0)}


def test_anomaly_rules(spark):
    df = spark.createDataFrame([(1, 1, -0.5), (2, 4, -0.5), (3, 2, 0.0), (4, 4, 0.2), (5, None, -1.0)],
                               "feedback_id BIGINT, rating INT, polarity DOUBLE")
    got = {r["feedback_id"]: r["reason"] for r in fops.label_feedback_anomalies(df).collect()}
    assert got == {1: "Poor Quality or Service", 2: "Negative Sentiment", 3: "Low Rating", 4: "Unknown"}


def test_cluster_marks_low_corner_anomalous(spark):
    rows = [(i, 5 if i % 2 else 1, 0.8 if i % 2 else -0.8) for i in range(40)]
    df = spark.createDataFrame(rows, "feedback_id BIGINT, rating INT, polarity DOUBLE")
    z = fops.standardize(df.withColumn("rating_d", F.col("rating").cast("double")), ["rating_d", "polarity"])
    z = z.withColumnRenamed("rating_d_z", "rating_z")
    out = fops.cluster_feedback(z).collect()
    for r in out:
        assert r["is_anomalous"] == (r["rating"] == 1)


def test_cluster_single_point_has_no_anomaly(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0)], "feedback_id BIGINT, rating_z DOUBLE, polarity_z DOUBLE")
    assert fops.cluster_feedback(df).where("is_anomalous").count() == 0


def test_cluster_job_runs(spark, root):
    out = feedback.feedback_anomaly_detection(spark, root)
    assert set(out.columns) >= {"feedback_id", "reason"}
    out.count()


def test_feedback_with_orders_column_order(spark, root):
    assert feedback.feedback_with_orders(spark, root).columns == [
        "feedback_id", "order_id", "rating", "comment", "total_price", "delivery_location", "order_time"]
