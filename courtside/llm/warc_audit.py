"""Fixity audit of web archives kept in two replicas.

Each replica's records are hashed, and ordered ranges of offsets are hashed over them level by
level into one Merkle tree per archive file. Only the roots are compared for all archives;
below a root, only branches that differ are followed, down to the records at fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

#: Bytes of archive below a lowest node, and nodes below each higher one.
RANGE_BYTES, FANOUT = 1 << 20, 16


def hash_records(records: DataFrame) -> DataFrame:
    """archive, offset and SHA-256 `digest` of every record (columns archive, offset, content).

    Null content counts as empty, a null archive as the archive named "", a null offset as -1;
    records that share archive and offset are hashed together, in the order of their digests.
    """
    each = records.select(
        F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("offset"),
        F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit(b"")), 256).alias("digest"))
    joined = F.array_join(F.array_sort(F.collect_list("digest")), "")
    return each.groupBy("archive", "offset").agg(
        F.when(F.count("digest") == 1, F.min("digest")).otherwise(F.sha2(joined, 256)).alias("digest"))


def build_level(below: DataFrame, width: int) -> DataFrame:
    """The nodes over `below` (archive, offset, digest), each covering `width` consecutive offsets or node numbers."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "digest")))
    text = F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c["offset"].cast("string"), c["digest"])), ";")
    return below.groupBy("archive", F.floor(F.col("offset") / width).alias("node")).agg(
        F.sha2(text, 256).alias("digest")).withColumnRenamed("node", "offset")


def merkle_trees(records: DataFrame, levels: int) -> list[DataFrame]:
    """Record hashes, then one table of nodes per level, the last with the archives' roots."""
    trees = [materialize(hash_records(records), "record-hashes")]
    for level in range(levels):
        trees.append(materialize(build_level(trees[-1], RANGE_BYTES if level == 0 else FANOUT), "tree-level"))
    return trees


def levels_for(last_offset: int | None) -> int:
    """Levels above the records until one node covers all offsets up to `last_offset`."""
    nodes, levels = max(last_offset or 0, 0) // RANGE_BYTES + 1, 1
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels + 1  # offset -1 has a node of its own until the last level


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    a, b = (t.select("archive", "offset", F.col("digest").alias(n)) for t, n in ((left, "left"), (right, "right")))
    return a.join(b, ["archive", "offset"], "full_outer").filter(~F.col("left").eqNullSafe(F.col("right")))


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """archive, offset, `problem` (changed, missing or extra in `right`) and both digests of every
    record that differs between two replicas (columns archive, offset, content).

    Equal replicas, empty ones included, give no rows.
    """
    last = max((t.agg(F.max(F.col("offset").cast("long"))).first()[0] or 0) for t in (left, right))
    levels = levels_for(last)
    trees = [merkle_trees(t, levels) for t in (left, right)]
    found = _differing(trees[0][levels], trees[1][levels])
    for level in range(levels - 1, -1, -1):
        width = RANGE_BYTES if level == 0 else FANOUT
        branches = found.select("archive", F.col("offset").alias("node"))
        below = [t[level].withColumn("node", F.floor(F.col("offset") / width)).join(
            branches, ["archive", "node"], "left_semi") for t in trees]
        found = materialize(_differing(*below), "differing")
    return found.select(
        "archive", "offset",
        F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "extra").otherwise("changed").alias("problem"),
        F.col("left").alias("left_digest"), F.col("right").alias("right_digest"))
