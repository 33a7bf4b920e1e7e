"""A manifest of a dataset as a tree of digests, and for each row the proof that it belongs to it.

Each group of rows is a tree: its leaves are the rows' digests, and every RUN
consecutive digests are hashed together, level by level, until one is left.
These subroots form one more tree, whose top is the dataset's root. So who
knows the root can check any row with the few digests that stand beside it on
its way up.

These come by pointer jumping. At first each node knows the digests beside it
and the node above. Then the table meets itself, again and again: each node
adds what the node it points to has gathered, and points to where that one
points. So the distance doubles, and a few joins take every node to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealpath.llm.staging import stage

#: Digests hashed together. A tree's height is the number of hexadecimal digits of its last place.
RUN = 16


def row_digest(*columns: Column) -> Column:
    """A row's digest: its values with their lengths in bytes, so that none can pass for another; ``-`` for a null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way."""
    return F.reduce(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all that stand beside the way, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its group, from 0, and the group's ``total``.

    The rows are sorted over all tasks, whatever the groups' sizes. Then the
    groups' counts in each task's range, a few numbers, tell where it starts.
    """
    by = [group, *order]
    ranged = stage(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()), "ordered-rows") \
        .withColumn("_part", F.shiftright("_row", 33))
    parts = ranged.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_group", "_of", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_size").over(whole).alias("total"))
    return ranged.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))) \
        .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "total")


def height(total: Column) -> Column:
    return F.when(total > 1, F.length(F.hex(total - 1))).otherwise(0)


def node(level: int) -> Column:
    """A node's name. The top of a group's tree is a leaf of the dataset's tree, which has number -1."""
    top = (F.col("tree") >= 0) & (F.col("height") <= level)
    return F.struct(F.when(top, -1).otherwise(F.col("tree")).cast("bigint").alias("tree"), F.when(top, 0).otherwise(level).alias("level"),
                    F.when(top, F.col("tree")).otherwise(F.shiftright("place", 4 * level)).alias("place"))


def beside(digests: Column, at: Column) -> Column:
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
                    F.array_join(F.slice(digests, at + 2, F.lit(RUN)), "").alias("after"))


def climb(nodes: DataFrame, level: int, tallest: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash the nodes of all trees level by level.

    ``nodes`` has ``tree``, its ``height``, ``place``, the least place among
    the leaves below, and ``digest``. Returns what stands beside each node on
    its way to the next one, and the top digest of each tree.
    """
    links, tops = [], []
    for level in range(level, tallest):
        tops.append(nodes.where(F.col("height") <= level))
        runs = nodes.where(F.col("height") > level).groupBy("tree", "height", F.shiftright("place", 4 * level + 4).alias("run")) \
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("members"))
        runs = stage(runs, "digest-runs")
        links.append(runs.select("tree", "height", "members", F.posexplode("members").alias("at", "member"))
                     .select("tree", "height", F.col("member.place").alias("place"), F.array(beside(F.col("members.digest"), F.col("at"))).alias("path"))
                     .select(node(level).alias("node"), node(level + 1).alias("above"), "path"))
        nodes = runs.select("tree", "height", F.col("members")[0]["place"].alias("place"), F.sha2(F.array_join("members.digest", ""), 256).alias("digest"))
    return links, reduce(DataFrame.unionByName, [*tops, nodes]).select("tree", "digest")


def proofs(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``path``: the digests before and after its own on each level up to the root.

    ``leaves`` has the rows' digests as ``leaf``. In each group they are in
    ascending ``order``, nulls first, and equal ones by digest. Groups are
    ordered likewise; a null group is one too. Repeated rows are leaves each.
    """
    rows = placed(leaves, group, [*order, "leaf"])
    groups = placed(leaves.select(F.col(group).alias("_name"), F.lit(0).alias("_all")).distinct(), "_all", ["_name"]) \
        .select("_name", F.col("place").alias("tree"), F.col("total").alias("groups"))
    rows = rows.join(groups, F.col(group).eqNullSafe(F.col("_name"))).withColumn("height", height(F.col("total")))
    runs = rows.groupBy("tree", "groups", "height", F.shiftright("place", 4).alias("run")) \
        .agg(F.sort_array(F.collect_list(F.struct("place", F.struct(*leaves.columns).alias("row")))).alias("members"))
    runs = stage(runs.withColumn("place", F.col("run") * RUN), "leaf-runs")
    tallest, count = runs.agg(F.max("height"), F.max("groups")).first()
    digests = F.col("members.row.leaf")
    nodes = runs.select("tree", "height", "place", F.when(F.col("height") > 0, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0]).alias("digest"))
    links, subroots = climb(nodes, 1, tallest or 0)
    subroots = stage(subroots, "subroots")
    top = len(f"{count - 1:x}") if count and count > 1 else 0
    more, root = climb(subroots.select(F.lit(-1).cast("bigint").alias("tree"), F.lit(top).alias("height"), F.col("tree").alias("place"), "digest"), 0, top)

    runs = runs.withColumn("node", node(1))
    if links or more:
        paths = stage(reduce(DataFrame.unionByName, [*links, *more]), "paths")
        for _ in range((max(tallest - 1, 0) + top - 1).bit_length()):
            further = paths.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("path").alias("rest"))
            paths = stage(paths.join(further, "above", "left").select(
                "node", F.coalesce("next", "above").alias("above"), F.concat("path", F.coalesce("rest", F.array())).alias("path")), "paths")
        runs = runs.join(paths.select("node", "path"), "node", "left")
    else:
        runs = runs.withColumn("path", F.lit(None))
    # The root is one row, so sending it everywhere is bounded by construction.
    runs = runs.join(subroots.withColumnRenamed("digest", "subroot"), "tree").crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))
    kind = "array<struct<before:string,after:string>>"
    own = F.when(F.col("height") > 0, F.array(beside(F.col("digests"), F.col("at")))).otherwise(F.array().cast(kind))
    return runs.select("height", "subroot", "root", "path", digests.alias("digests"), F.posexplode("members").alias("at", "member")) \
        .select("member.row.*", "subroot", "root", F.concat(own, F.coalesce(F.col("path").cast(kind), F.array().cast(kind))).alias("path"))
