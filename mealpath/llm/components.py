"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every vertex of ``links`` (columns a, b) but the least of each component, which is its id.

    Large-star and small-star steps in turn replace links by ones to smaller
    neighbours until every component is a star around its least vertex. A
    vertex's neighbours are never gathered: their least is an aggregate, and
    joined back. The result can stand for the links when more are added.
    """
    edges = stage(oriented(links), "component-links")
    while not are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        wide = oriented(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        joined = wide.join(least, "a")
        edges = stage(oriented(joined.select("b", "m").union(joined.select("a", "m")).toDF("a", "b")), "component-links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def are_stars(edges: DataFrame) -> bool:
    """Whether every vertex with a smaller neighbour has only that one, and no larger ones."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("lower"), F.lit(0).alias("higher")) \
        .union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("lower").alias("lower"), F.max("higher").alias("higher")) \
        .filter("lower > 0 and lower + higher > 1").isEmpty()


def oriented(links: DataFrame) -> DataFrame:
    """Each link once, from the larger vertex to the smaller."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
