"""Sentiment learned from the ratings that came with comments, in place of a fixed word list.

A word, or a pair of neighbouring words ("not good"), weighs as much as it is
more frequent in comments with four or five stars than in those with one or
two. A comment's polarity follows from the sum of its terms' weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealpath.operators.feedback import tokens

#: A term counts as if it had been seen so often more, spread as all terms are; so rare terms weigh little.
PRIOR = 2.0

SHARES = 64


def held_out(text: str = "comment", parts: int = 5) -> Column:
    """True for one comment in ``parts``. Equal comments fall on the same side, so none is both learned and tested."""
    return F.pmod(F.xxhash64(F.array_join(tokens(text), " ")), F.lit(parts)) == 0


def comment_terms(text: str = "comment") -> Column:
    """The distinct words of a comment and pairs of neighbouring words."""
    words = tokens(text)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda pair: pair.isNotNull())))


def term_weights(feedback: DataFrame, text: str = "comment") -> DataFrame:
    """(term, weight) from comments rated 1, 2, 4 or 5; other ratings say nothing."""
    liked = F.when(F.col("rating").isin(4, 5), 1).when(F.col("rating").isin(1, 2), 0)
    rated = feedback.select(liked.alias("liked"), F.explode(comment_terms(text)).alias("term")).where("liked IS NOT NULL")
    terms = rated.groupBy("term").agg(F.sum("liked").alias("good"), F.sum(1 - F.col("liked")).alias("bad"))
    total = terms.agg(F.sum("good").alias("_good"), F.sum("bad").alias("_bad"))  # one row
    share = (F.col("_good") + 1) / (F.col("_good") + F.col("_bad") + 2)
    weight = F.ln((F.col("good") + PRIOR * share) / share) - F.ln((F.col("bad") + PRIOR * (1 - share)) / (1 - share))
    return terms.join(F.broadcast(total)).select("term", weight.alias("weight"))


def learned_polarity(feedback: DataFrame, weights: DataFrame, text: str = "comment") -> DataFrame:
    """Add ``polarity`` in [-1, 1]: 0 for comments without a known term, or without text.

    Equal comments are scored together, in up to ``SHARES`` groups so that a
    very common one is spread over as many tasks.
    """
    same = ["_said", "_share"]
    rows = feedback.withColumn("_share", F.pmod(F.xxhash64(*feedback.columns), F.lit(SHARES))).withColumn("_said", F.array_join(tokens(text), " "))
    terms = rows.select(same).distinct().select(*same, F.explode(comment_terms("_said")).alias("term"))
    scores = terms.join(weights, "term").groupBy(same).agg(F.tanh(F.sum("weight") / 2).alias("polarity"))
    return rows.join(scores, same, "left").withColumn("polarity", F.coalesce("polarity", F.lit(0.0))).drop(*same)
