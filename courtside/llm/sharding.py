"""Shards of nearly equal size whose documents are alike in their metadata.

A k-d tree parts the corpus: every node is cut at the weighted median of its widest metadata
dimension, weighted by bytes, until each leaf is one shard. The medians of all nodes of a level
are found together, by histograms that narrow down on them; only their bounded sums leave the
executors. Documents with equal text and metadata share a place in every dimension, so they
stay in one shard unless they are too many for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize

#: A place is a coordinate of 22 bits, then 40 bits of the text's hash.
COORDINATE_BITS, TEXT_BITS = 22, 40
#: Bars of one histogram.
BARS = 1024
#: Share of a shard's bytes by which a cut may miss its median to keep equal texts together.
SLACK = 0.005
#: Rows put on top of a document's bytes, for its id and length in a file.
OVERHEAD = 16
#: Parts of a shard that are numbered side by side.
BLOCKS = 256


@dataclass
class Node:
    """Shards `first` to `first + count - 1`; once cut, rows before (`at`, `tie`) in `dimension` go left."""

    first: int
    count: int
    dimension: int = 0
    at: int = 0
    tie: int = 0
    sides: tuple[Node, Node] | None = None

    def place(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if not self.sides:
            return F.lit(self.first)
        place = F.col(f"at{self.dimension}")
        left = (place < self.at) | ((place == self.at) & (F.col("tie") < self.tie))
        return F.when(left, self.sides[0].place()).otherwise(self.sides[1].place())


@dataclass
class Range:
    """Keys from `low` to `high` hold a median: `below` bytes lie before them, `inside` within."""

    low: int
    high: int
    below: int
    inside: int

    def cut(self, wanted: float) -> int:
        """The end of the range that leaves closer to `wanted` bytes before it."""
        return self.low if wanted - self.below < self.inside / 2 else self.high + 1


@dataclass
class ShardTree:
    """A fitted tree; `scales` holds the least and largest value of each numeric dimension, None for text."""

    dimensions: list[Column]
    scales: list[tuple[float, float] | None]
    root: Node

    def assign(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """`doc` (the columns of `docs` as a struct) and `shard` for every row, without a shuffle."""
        placed = _places(docs, self.dimensions, self.scales, text, doc_id, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
        return placed.select("doc", self.root.place().alias("shard"))


def _scales(docs: DataFrame, dimensions: list[Column]) -> list[tuple[float, float] | None]:
    values = docs.select(*[d.alias(f"d{i}") for i, d in enumerate(dimensions)])
    numeric = [name for name, kind in values.dtypes if kind != "string"]
    if not numeric:
        return [None] * len(dimensions)
    number = lambda name: F.nanvl(F.col(name).cast("double"), F.lit(None))
    ends = values.agg(*[f(number(name)).alias(f"{f.__name__}_{name}") for name in numeric for f in (F.min, F.max)]).first()
    return [(ends[f"min_d{i}"] or 0.0, ends[f"max_d{i}"] or 0.0) if f"d{i}" in numeric else None for i in range(len(dimensions))]


def _places(docs: DataFrame, dimensions: list[Column], scales: list, text: str, doc_id: str, *keep: Column) -> DataFrame:
    """The columns `keep`, `size`, `tie` and the row's place `at0`, `at1`... in every dimension; nulls come first."""
    body = F.coalesce(F.col(text), F.lit(""))
    hashed = F.shiftrightunsigned(F.xxhash64(body), 64 - TEXT_BITS)
    places = []
    for i, (dimension, scale) in enumerate(zip(dimensions, scales, strict=True)):
        if scale is None:
            coordinate = F.shiftrightunsigned(F.xxhash64(dimension), 64 - COORDINATE_BITS)
        else:
            share = (dimension.cast("double") - scale[0]) / ((scale[1] - scale[0]) or 1.0)
            coordinate = F.floor(F.least(F.greatest(F.nanvl(share, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * (2**COORDINATE_BITS - 1))
        places.append(F.shiftleft(F.coalesce(coordinate, F.lit(0)).cast("long"), TEXT_BITS).bitwiseOR(hashed).alias(f"at{i}"))
    return docs.select(*keep, (F.octet_length(body) + OVERHEAD).cast("long").alias("size"),
                       F.shiftrightunsigned(F.xxhash64(F.col(doc_id), body), 2).alias("tie"), *places)


def _by_node(values: dict[int, int | float], size: int) -> Column:
    """The value of each row's node."""
    return F.get(F.array(*[F.lit(values.get(i, 0)) for i in range(size)]), F.col("node"))


def _medians(rows: DataFrame, wanted: dict[int, float], slack: float, size: int) -> dict[int, Range]:
    """For each node the narrow range of `key` before which `wanted` bytes lie, from rows (node, key, size)."""
    ends = rows.groupBy("node").agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    found = {node: Range(low, high, 0, total) for node, low, high, total in ends}
    while True:
        open_ = {n: r for n, r in found.items() if r.inside > slack and r.high > r.low}
        if not open_:
            return found
        steps = {n: (r.high - r.low) // BARS + 1 for n, r in open_.items()}
        above = rows.filter(F.col("node").isin(list(open_))).select(
            "node", "size", (F.col("key") - _by_node({n: r.low for n, r in open_.items()}, size)).alias("above"),
            _by_node({n: r.high - r.low for n, r in open_.items()}, size).alias("most"), _by_node(steps, size).alias("step"))
        bars = above.filter("above between 0 and most").selectExpr("node", "size", "above div step as bar").groupBy("node", "bar").agg(
            F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bar"))
        missing = _by_node({n: float(wanted[n] - r.below) for n, r in open_.items()}, size)
        last = Window.partitionBy("node")
        reached = bars.withColumn("upto", upto).withColumn("all", F.sum("bytes").over(last)).filter(
            (F.col("upto") >= missing) | (F.col("upto") == F.col("all")))
        for node, bar in reached.groupBy("node").agg(F.min(F.struct("bar", "bytes", "upto"))).collect():
            old, step = found[node], steps[node]
            low = old.low + bar["bar"] * step
            found[node] = Range(low, min(low + step - 1, old.high), old.below + bar["upto"] - bar["bytes"], bar["bytes"])


def fit_tree(places: DataFrame, dimensions: int, shards: int) -> Node:
    """The tree over a stored table of `size`, `tie` and places; jobs and collected rows depend on `shards` only."""
    root = Node(0, shards)
    leaves = [root]
    slack = (places.agg(F.sum("size")).first()[0] or 0) / shards * SLACK
    while leaves := [n for n in leaves if n.count > 1]:
        rows = places.withColumn("node", root.place()).filter(F.col("node").isin([n.first for n in leaves]))
        spread = [(F.max(f"at{i}") - F.min(f"at{i}")).alias(f"spread{i}") for i in range(dimensions)]
        facts = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect()}
        nodes = {n.first: n for n in leaves if n.first in facts}
        wanted = {}
        for first, node in nodes.items():
            node.dimension = max(range(dimensions), key=lambda i, first=first: facts[first][f"spread{i}"])
            wanted[first] = facts[first]["bytes"] * (node.count // 2) / node.count
        own = F.get(F.array(*[F.col(f"at{i}") for i in range(dimensions)]), _by_node({f: n.dimension for f, n in nodes.items()}, shards))
        found = _medians(rows.select("node", "size", own.alias("key")), wanted, slack, shards)
        crowds = {f: r for f, r in found.items() if r.inside > slack}
        if crowds:  # one place with more bytes than the slack is cut between its documents
            there = rows.filter(F.col("node").isin(list(crowds)) & (own == _by_node({f: r.low for f, r in crowds.items()}, shards)))
            rest = {f: wanted[f] - r.below for f, r in crowds.items()}
            ties = _medians(there.select("node", "size", F.col("tie").alias("key")), rest, slack, shards)
        for first, node in nodes.items():
            if first in crowds:
                node.at, node.tie = found[first].low, ties[first].cut(rest[first])
            else:
                node.at = found[first].cut(wanted[first])
        for node in leaves:
            half = node.count // 2
            node.sides = Node(node.first, half), Node(node.first + half, node.count - half)
        leaves = [side for node in leaves for side in node.sides]
    return root


def fit_shards(docs: DataFrame, dimensions: list[Column], shards: int, text: str = "text", doc_id: str = "doc_id") -> ShardTree:
    """A tree that parts `docs` into `shards` shards by `dimensions`, columns of metadata of any text or number type."""
    scales = _scales(docs, dimensions)
    places = materialize(_places(docs, dimensions, scales, text, doc_id), "places")
    return ShardTree(dimensions, scales, fit_tree(places, len(dimensions), shards))


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """A stored table with `slot`, the row's number in its shard, from 0 without gaps.

    Shards are numbered in blocks side by side, so that none of them is gathered in one task.
    """
    order = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    blocked = rows.withColumns({"_order": order, "_block": F.pmod(order, F.lit(BLOCKS)).cast("int")})
    counts = blocked.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(shard).orderBy("_block")) - F.col("_rows")
    starts = F.broadcast(counts.select(shard, "_block", before.alias("_start")))  # at most BLOCKS rows a shard
    number = F.row_number().over(Window.partitionBy(shard, "_block").orderBy("_order"))
    slotted = blocked.withColumn("_number", number).join(starts, [shard, "_block"])
    return slotted.select(*rows.columns, (F.col("_start") + F.col("_number") - 1).alias("slot"))


def shard_documents(docs: DataFrame, dimensions: list[Column], shards: int = 40, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """doc_id, `size` (UTF-8 bytes and OVERHEAD), `text_crc32`, `shard` and `slot` for every row of `docs`.

    Null texts are empty, null metadata counts as the least value. Rows equal in id and text are never
    parted, and rows are more than one document only when they are given more than once. Where documents
    are fewer than shards, or one exceeds a shard, sizes are as near as whole documents allow.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scales = _scales(docs, dimensions)
    places = materialize(_places(docs, dimensions, scales, text, doc_id, F.col(doc_id).alias("doc_id"),
                                 F.crc32(body.cast("binary")).alias("text_crc32")), "places")
    root = fit_tree(places, len(dimensions), shards)
    placed = places.select("doc_id", "size", "text_crc32", root.place().alias("shard"))
    return with_slots(materialize(placed, "shards"))
