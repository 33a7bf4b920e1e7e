"""Feedback: joins to orders, rating summaries, lexicon sentiment, standardisation,
k-means clustering and rule-based anomaly labels.

Sentiment is scored with a small lexicon of our own: a comment's polarity is
the mean polarity of its lexicon words, each multiplied by a directly
preceding intensifier and by -0.5 after a negator, clamped to [-1, 1]; a
comment with no lexicon word (or no text) scores 0. Scoring runs inside each
row with higher-order functions over the token array, so it needs no join,
no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word polarities in [-1, 1] for short food and delivery reviews.
POLARITY = {
    "good": 0.7, "great": 0.8, "excellent": 1.0, "amazing": 0.8, "perfect": 1.0, "best": 1.0,
    "tasty": 0.7, "delicious": 0.9, "fresh": 0.5, "hot": 0.3, "loved": 0.7, "love": 0.6,
    "polite": 0.5, "friendly": 0.5, "nice": 0.6, "fast": 0.4, "quick": 0.4, "ok": 0.2,
    "fine": 0.2, "wonderful": 0.9, "fantastic": 0.9, "happy": 0.7, "yummy": 0.8,
    "bad": -0.7, "worst": -1.0, "terrible": -1.0, "awful": -1.0, "horrible": -1.0,
    "slow": -0.4, "late": -0.4, "cold": -0.5, "soggy": -0.6, "rude": -0.7, "missing": -0.4,
    "salty": -0.3, "stale": -0.6, "poor": -0.5, "wrong": -0.5, "dirty": -0.6, "burnt": -0.5,
    "disappointing": -0.6, "bland": -0.4, "average": -0.1,
    "👍": 0.5, "😡": -0.7, "😋": 0.6, "👎": -0.5, ":)": 0.5, ":(": -0.5,
}

# Words that scale the next word's polarity.
INTENSIFIERS = {"really": 1.3, "very": 1.3, "extremely": 1.5, "so": 1.2, "too": 1.2, "quite": 1.1,
                "super": 1.3}

# Words that flip and soften the next word's polarity.
NEGATORS = ["not", "never", "no", "hardly", "didn", "isn", "wasn", "don", "doesn"]

NEGATION_FACTOR = -0.5
TOKEN = r"\p{L}+|:\)|:\(|[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}]"


def _map(d: dict) -> Column:
    pairs = []
    for k, v in d.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.create_map(*pairs)


def tokens(text) -> Column:
    """Lower-cased words, emoticons and emoji of a text column; empty for NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TOKEN), 0)


def polarity_of_tokens(toks, lexicon: dict | None = None, intensifiers: dict | None = None,
                       negators: list | None = None) -> Column:
    """Polarity in [-1, 1] of a token array column; 0 with no lexicon word.

    Each token is paired with the one before it (the array shifted by one),
    so every token is looked at once and nothing is re-tokenised.
    """
    lex = _map(lexicon or POLARITY)
    boost = _map(intensifiers or INTENSIFIERS)
    neg = F.array(*[F.lit(w) for w in (negators or NEGATORS)])
    t = F.col(toks) if isinstance(toks, str) else toks
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))))

    def word_score(tok, before):
        base = F.try_element_at(lex, tok)
        factor = F.coalesce(F.try_element_at(boost, before), F.lit(1.0))
        negated = F.coalesce(F.array_contains(neg, before), F.lit(False))
        return base * F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(factor)

    scores = F.filter(F.zip_with(t, prev, word_score), lambda s: s.isNotNull())
    total = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s)
    mean = F.when(F.size(scores) > 0, total / F.size(scores)).otherwise(F.lit(0.0))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), mean))


def score_sentiment(feedback: DataFrame, text: str = "comment", out: str = "polarity") -> DataFrame:
    """Add the lexicon polarity of ``text``; tokens are computed once per row."""
    return (feedback.withColumn("_tokens", tokens(text))
            .withColumn(out, polarity_of_tokens("_tokens")).drop("_tokens"))


def sentiment_label(p) -> Column:
    c = F.col(p) if isinstance(p, str) else p
    return F.when(c > 0, "Positive").when(c < 0, "Negative").otherwise("Neutral")


def sentiment_counts(scored: DataFrame) -> DataFrame:
    """Positive (> 0), Negative (< 0) and Neutral counts; all three rows always present."""
    agg = scored.agg(F.count_if(F.col("polarity") > 0).alias("Positive"),
                     F.count_if(F.col("polarity") < 0).alias("Negative"),
                     F.count_if(~(F.col("polarity") > 0) & ~(F.col("polarity") < 0)).alias("Neutral"))
    return agg.select(F.inline(F.array(*[F.struct(F.lit(k).alias("sentiment"), F.col(k).alias("comments"))
                                         for k in ("Positive", "Negative", "Neutral")])))


def sentiment_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Counts over ``bins`` equal bins on [-1, 1] (1.0 falls in the last bin); empty bins are 0."""
    b = F.least(F.width_bucket(F.col("polarity"), F.lit(-1.0), F.lit(1.0), F.lit(bins)), F.lit(bins))
    counts = scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    spine = scored.sparkSession.range(1, bins + 1).select(F.col("id").alias("bin"))
    width = 2.0 / bins
    return F.broadcast(spine).join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), (F.lit(-1.0) + (F.col("bin") - 1) * width).alias("lower"),
        (F.lit(-1.0) + F.col("bin") * width).alias("upper"),
        F.coalesce("_n", F.lit(0)).alias("comments"))


def sentiment_by_rating(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("rating").isNotNull()).groupBy("rating")
            .agg(F.avg("polarity").alias("mean_polarity"), F.count(F.lit(1)).alias("comments")))


def rating_summary(feedback: DataFrame) -> DataFrame:
    """Count per non-NULL rating and the overall mean rating on every row."""
    rated = feedback.where(F.col("rating").isNotNull())
    counts = rated.groupBy("rating").agg(F.count(F.lit(1)).alias("feedback_count"))
    mean = rated.agg(F.avg("rating").alias("mean_rating"))
    return counts.crossJoin(F.broadcast(mean))


def feedback_sentiment_report(scored: DataFrame) -> DataFrame:
    """Per sentiment class: comments, their mean rating and mean polarity, and the share of all comments."""
    s = scored.withColumn("sentiment", sentiment_label("polarity"))
    per = s.groupBy("sentiment").agg(F.count(F.lit(1)).alias("comments"),
                                     F.avg("rating").alias("mean_rating"),
                                     F.avg("polarity").alias("mean_polarity"))
    classes = scored.sparkSession.createDataFrame([("Positive",), ("Negative",), ("Neutral",)], "sentiment STRING")
    total = s.agg(F.count(F.lit(1)).alias("_t"))
    return (F.broadcast(classes).join(per, "sentiment", "left").crossJoin(F.broadcast(total))
            .select("sentiment", F.coalesce("comments", F.lit(0)).alias("comments"), "mean_rating",
                    "mean_polarity",
                    F.try_divide(F.coalesce("comments", F.lit(0)) * 100.0, F.col("_t")).alias("share")))


def feedback_with_orders(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Feedback of known orders with the order's total, location and raw time text."""
    o = orders.select("order_id", "total_price", "delivery_location", "order_time")
    return feedback.select("feedback_id", "order_id", "rating", "comment").join(o, "order_id", "inner").select(
        "feedback_id", "order_id", "rating", "comment", "total_price", "delivery_location", "order_time")


def standardize(df: DataFrame, columns: list[str], suffix: str = "_z") -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])
    j = df.crossJoin(F.broadcast(stats))
    for c in columns:
        s = F.col(f"_s_{c}")
        j = j.withColumn(f"{c}{suffix}", F.when((s.isNull()) | (s == 0), F.lit(0.0))
                         .otherwise((F.col(c) - F.col(f"_m_{c}")) / s))
    return j.drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


def standardized_feedback(joined: DataFrame) -> DataFrame:
    """Rated feedback of known orders with z-scores of rating and polarity."""
    rated = score_sentiment(joined).where(F.col("rating").isNotNull())
    rated = rated.withColumn("rating_d", F.col("rating").cast("double"))
    z = standardize(rated, ["rating_d", "polarity"])
    return z.withColumnRenamed("rating_d_z", "rating_z").drop("rating_d")


def cluster_feedback(standardized: DataFrame, k: int = 2, seed: int = 42, partitions: int = 8) -> DataFrame:
    """k-means on (rating_z, polarity_z); the cluster whose centre has the lowest coordinate sum is anomalous.

    The model is fitted on the distinct points weighted by their counts, in a
    fixed partitioning and order, so the fit does not depend on how the input
    was split. With fewer than two distinct points no cluster is anomalous.
    """
    points = (standardized.groupBy("rating_z", "polarity_z").agg(F.count(F.lit(1)).cast("double").alias("w"))
              .repartition(partitions, "rating_z", "polarity_z").sortWithinPartitions("rating_z", "polarity_z"))
    assembler = VectorAssembler(inputCols=["rating_z", "polarity_z"], outputCol="features")
    distinct_points = points.count()
    if distinct_points < 2:
        return standardized.withColumn("cluster", F.lit(0)).withColumn("is_anomalous", F.lit(False))
    model = KMeans(k=min(k, distinct_points), seed=seed, weightCol="w", featuresCol="features",
                   predictionCol="cluster").fit(assembler.transform(points))
    centers = [float(c[0] + c[1]) for c in model.clusterCenters()]
    anomalous = min(range(len(centers)), key=lambda i: (centers[i], i))
    labelled = model.transform(assembler.transform(standardized)).drop("features")
    return labelled.withColumn("is_anomalous", F.col("cluster") == anomalous)


def anomaly_reason(rating, p) -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    q = F.col(p) if isinstance(p, str) else p
    return (F.when((r <= 2) & (q < 0), "Poor Quality or Service").when(q < 0, "Negative Sentiment")
            .when(r <= 2, "Low Rating").otherwise("Unknown"))


def label_feedback_anomalies(df: DataFrame) -> DataFrame:
    """Rule labels from rating and polarity; rows with a NULL rating are left out."""
    return (df.where(F.col("rating").isNotNull())
            .select("feedback_id", "rating", "polarity", anomaly_reason("rating", "polarity").alias("reason")))


def feedback_anomalies(clustered: DataFrame) -> DataFrame:
    """Rows of the anomalous cluster with their rule label."""
    return (clustered.where(F.col("is_anomalous"))
            .select("feedback_id", "order_id", "rating", "polarity", "rating_z", "polarity_z",
                    anomaly_reason("rating", "polarity").alias("reason")))


def ingest_feedback(submissions: DataFrame, orders: DataFrame) -> DataFrame:
    """Outcome per submission: no_rating, unknown_order or accepted (customer taken from the order)."""
    o = orders.select("order_id", F.col("customer_id").alias("_order_customer"), F.lit(True).alias("_known"))
    j = submissions.join(o, "order_id", "left")
    outcome = (F.when(F.col("rating").isNull(), "no_rating")
               .when(F.col("_known").isNull(), "unknown_order").otherwise("accepted"))
    return j.withColumn("outcome", outcome).withColumn(
        "customer_id", F.when(F.col("outcome") == "accepted", F.col("_order_customer"))).drop(
        "_order_customer", "_known")
