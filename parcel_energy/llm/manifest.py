"""A Merkle manifest: hashes that prove each row of a table, and a root for the whole table.

Every row is a leaf.  The leaves of a group stand in order, and each run of 16 becomes
the hash of its digests, until one is left; the groups' digests form one more tree in the
same way.  An aligned block of 256 nodes keeps each of its levels as one string of hex
digests.  Substrings of fixed width are hashed to parents, and those on both sides of a node
are its siblings.  The blocks' own digests are the nodes of the next round.  No task
holds more than one block.

``manifest`` gives each row its path, from which ``folded`` recomputes the root: a row
that was changed, moved or added leads to another one.
Defined results: a null value counts as missing, unlike an empty text; null groups and keys
come first; rows with the same key stand in the order of their leaves; repeated rows have a leaf
each; very long texts are hashed whole; an empty table gives an empty result; further
columns have no part in it, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_energy.llm.common import saved

#: Nodes that are hashed together, and digits of a digest.
RUN, WIDTH = 16, 64
#: Nodes that one string holds: two levels of the tree lie within a block.
BLOCK = RUN * RUN


def row_leaf(*values: Column) -> Column:
    """The digest of a row's values, each with its length in bytes, so that none runs into the next."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_leaf(text: str | Column = "text") -> Column:
    """The leaf of a document, or of one that holds another ``text``."""
    return row_leaf(*map(F.col, ("doc_id", "source", "lang", "n_chars")), F.col(text) if isinstance(text, str) else text)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _ranked(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``nodes(group, key, digest, row)`` with ``rank``, the place in the group from 0, and its size ``total``."""
    order = ["group", "key", "digest", "tie"]  # the last deals out rows that are equal
    nodes = saved(spark, nodes.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    ordered = nodes.repartitionByRange(*order).sortWithinPartitions(*order).drop("key", "tie")
    ordered = saved(spark, ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    spans = ordered.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    earlier = F.sum("rows").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = saved(spark, spans.select("group", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                                      F.sum("rows").over(group).alias("total")), "leaf-spans")
    return ordered.join(spans, ["group", "part"]).select(
        "group", (F.col("at") + F.col("shift")).alias("rank"), "total", "digest", "row")


def _siblings(level: str, place: Column) -> Column:
    """The digests before and after ``place`` in its run."""
    within = place % RUN
    return F.struct(F.substring(F.col(level), (place - within) * WIDTH + 1, within * WIDTH).alias("before"),
                    F.substring(F.col(level), (place + 1) * WIDTH + 1, (RUN - 1 - within) * WIDTH).alias("after"))


def _climb(spark: SparkSession, nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``row``, ``digest`` and ``path`` of each of the ranked ``nodes``, and the ``top`` it leads to.

    ``largest`` is the size of the largest group.  ``above`` takes the digest of each
    whole group and gives it ``top`` and the path from there on.
    """
    blocks = nodes.groupBy("group", F.expr(f"rank div {BLOCK}").alias("block")).agg(
        F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("rank", "digest", "row"))).alias("members"))
    blocks = blocks.withColumn("low", F.array_join("members.digest", ""))
    runs = F.sequence(F.lit(0), F.expr(f"(size(members) - 1) div {RUN}"))
    parents = F.transform(runs, lambda i: F.sha2(F.substring(F.col("low"), i * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256))
    blocks = blocks.withColumn("high", F.array_join(parents, ""))
    total = F.col("total")
    digest = F.when(total == 1, F.col("low")).when(total <= RUN, F.col("high")).otherwise(F.sha2("high", 256))
    blocks = saved(spark, blocks.withColumn("digest", digest), "hash-blocks")

    tops = blocks.select("group", F.col("block").alias("rank"), F.expr(f"(total - 1) div {BLOCK} + 1").alias("total"),
                         "digest", F.struct("group", "block").alias("row"))
    upper = _climb(spark, tops, -(-largest // BLOCK), above) if largest > BLOCK else above(tops)
    upper = upper.select("row.group", "row.block", F.col("path").alias("upper"), "top")
    members = blocks.join(upper, ["group", "block"]).select(
        "total", "low", "high", "upper", "top", F.posexplode("members").alias("place", "member"))
    levels = F.array(_siblings("low", F.col("place")), _siblings("high", F.expr(f"place div {RUN}")))
    depth = F.when(total == 1, 0).when(total <= RUN, 1).otherwise(2)
    return members.select("member.row", "member.digest", F.concat(F.slice(levels, 1, depth), "upper").alias("path"), "top")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("total")).first()[0] or 0


def manifest(spark: SparkSession, rows: DataFrame, leaf: Column, group: Column, key: Column, *kept: Column) -> DataFrame:
    """The ``leaf``, ``path``, ``subroot`` of its group and ``root`` of each row, whose ``kept`` columns are in ``row``."""
    def whole_table(groups: DataFrame) -> DataFrame:
        nodes = _ranked(spark, groups.select(F.lit("").alias("group"), F.col("group").alias("key"), "digest", "row"))
        tree = _climb(spark, nodes, _largest(nodes), lambda top: top.select(
            "row", F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"), F.col("digest").alias("top")))
        return tree.select("row", "path", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))

    name = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))  # a null group comes before all others
    nodes = _ranked(spark, rows.select(name.alias("group"), key.alias("key"), leaf.alias("digest"), F.struct(*kept).alias("row")))
    return _climb(spark, nodes, _largest(nodes), whole_table).select("row", F.col("digest").alias("leaf"), "path", "top.*")
