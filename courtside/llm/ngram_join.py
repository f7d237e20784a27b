"""Groups of documents whose word shingles largely agree.

The global order of shingles (by hash) is cut into fragments. Documents alike enough agree
entirely in some of many narrow fragments, which proposes pairs; each pair's overlap is then
counted fragment by fragment, on different machines, and summed.

Documents with equal shingles are joined as one set. Within a crowd of near copies not all
pairs are counted: sets are first compared with the most typical one that has the same fragment,
and only pairs that could still join two different groups follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.rows import broadcast_if_small, keyed_texts
from courtside.llm.shingles import mix, shingle_sets
from courtside.session import materialize

#: Sets below this size propose pairs by their first shingles, larger ones by whole fragments.
SMALL = 64
#: Narrow fragments compared, at most, for each set, and how many of them a set must share with others.
#: A pair at the threshold agrees in a third of them or more, so that it agrees in fewer than two for
#: about two such pairs in a million, and four in 100,000 among sets of fewer than 128 shingles.
COMPARED, AGREEING = 40, 2
#: Fragments in which overlaps are counted separately.
FRAGMENTS = 8
#: Words of 64 bits in which the shingles of a set are marked.
WORDS = 32


def _signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the fragments, or first shingles, by which this set meets similar ones."""
    n, found = len(shingles), []
    if n < SMALL:
        found.append(mix(shingles[:n - (percent * n + 99) // 100 + 1]))
    size_class = n.bit_length() - 1
    for level in (size_class, size_class + 1):
        # a larger partner's class decides the fragments, so smaller sets also cut by the next class
        if (1 << level) < SMALL or (level > size_class and 100 * n < percent << level):
            continue
        fragments = shingles >> np.uint64(64 - level + 1)
        kept = int(np.searchsorted(fragments, min(COMPARED, 1 << (level - 1))))
        if kept:
            starts = np.flatnonzero(np.diff(fragments[:kept], prepend=np.uint64(2**64 - 1)))
            sums = np.add.reduceat(mix(shingles[:kept] + np.uint64(level)), starts)
            found.append(mix(sums))
    return np.concatenate(found)


def _summary(percent: int):
    @F.arrow_udf("struct<n: long, a: long, b: long, signatures: array<long>>")
    def summary(text: pa.Array) -> pa.Array:
        sizes, first, second, signatures = [], [], [], []
        for shingles in shingle_sets(text.to_pylist()):
            sizes.append(len(shingles))
            first.append(int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)))
            second.append(int(mix(~shingles).sum(dtype=np.uint64).astype(np.int64)))
            signatures.append(_signatures(shingles, percent).astype(np.int64) if len(shingles) else [])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
             pa.array(signatures, pa.list_(pa.int64()))], names=["n", "a", "b", "signatures"])

    return summary


def _fragments():
    @F.arrow_udf("array<struct<fragment: int, shingles: array<long>>>")
    def fragments(text: pa.Array) -> pa.Array:
        rows = []
        for shingles in shingle_sets(text.to_pylist()):
            cuts = np.searchsorted(shingles, np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS))
            rows.append([{"fragment": i, "shingles": part.astype(np.int64)}
                         for i, part in enumerate(np.split(shingles, cuts)) if len(part)])
        return pa.array(rows, pa.list_(pa.struct([("fragment", pa.int32()), ("shingles", pa.list_(pa.int64()))])))

    return fragments


def _overlaps(pairs: DataFrame, fragments: DataFrame, sizes: DataFrame) -> DataFrame:
    """`pairs` (x, y) with their sizes and `common`, the overlap summed over their fragments."""
    left = fragments.select(F.col("node").alias("x"), "fragment", F.col("shingles").alias("of_x"))
    left = left.join(broadcast_if_small(pairs.select("x").distinct()), "x", "left_semi")  # leaders are far fewer than sets
    right = fragments.select(F.col("node").alias("y"), "fragment", F.col("shingles").alias("of_y"))
    partial = right.join(broadcast_if_small(pairs), "y").join(left, ["x", "fragment"]).select(
        "x", "y", F.size(F.array_intersect("of_x", "of_y")).alias("common"))
    common = partial.groupBy("x", "y").agg(F.sum("common").alias("common"))
    n = lambda c: sizes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"))
    return common.join(n("x"), "x").join(n("y"), "y")


def _enough(common: Column, n_x: Column, n_y: Column, percent: int) -> Column:
    """Whether sets of these sizes with `common` shingles in common share `percent` of their union."""
    return common * (100 + percent) >= percent * (n_x + n_y)


def _leader_pairs(sets: DataFrame) -> DataFrame:
    """(x, y): for every signature, its most typical set x with each other set y that has it.

    The most typical set is the one whose signatures are the most common. In a crowd of near copies
    this is a text with few changes, which most of the others resemble.
    """
    signed = sets.select("node", (F.col("n") < SMALL).alias("small"), F.explode("signatures").alias("signature"))
    several = signed.groupBy("signature").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    met = materialize(signed.join(several, "signature"), "met-sets")
    weights = met.groupBy("node").agg(F.sum("sets").alias("weight"), F.count(F.lit(1)).alias("shared"), F.max("small").alias("small"))
    # one fragment alone is shared by chance, a quoted passage for example
    met = met.select("node", "signature").join(weights.filter(f"small or shared >= {AGREEING}"), "node")
    leaders = met.groupBy("signature").agg(F.max(F.struct("weight", "node"))["node"].alias("x"))
    return met.join(leaders, "signature").filter("node != x").select("x", F.col("node").alias("y")).distinct()


def _marked(sets: DataFrame, fragments: DataFrame) -> DataFrame:
    """`sets` with `marks`, a bitmap in which every shingle of the set sets one bit."""
    nodes = broadcast_if_small(sets.select("node").distinct())
    shingles = fragments.join(nodes, "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    word, bit = F.shiftrightunsigned("shingle", 6).bitwiseAND(WORDS - 1), F.expr("shiftleft(1L, int(shingle & 63))")
    words = [F.coalesce(F.bit_or(F.when(word == i, bit)), F.lit(0)) for i in range(WORDS)]
    marks = materialize(shingles.groupBy("node").agg(F.array(*words).alias("marks")), "marks")
    return sets.join(broadcast_if_small(marks, 100_000), "node")


def _marks_agree(percent: int) -> Column:
    """Whether the bitmaps of x and y let them be similar: every bit that only one has is a shingle that the other lacks."""
    only = lambda a, b: F.bit_count(a.bitwiseAND(F.bitwise_not(b)))
    lacking = lambda a, b: F.aggregate(F.zip_with(f"marks_{a}", f"marks_{b}", only), F.lit(0), lambda total, bits: total + bits)
    most = F.least(F.col("n_x") - lacking("x", "y"), F.col("n_y") - lacking("y", "x"))
    return _enough(most, F.col("n_x"), F.col("n_y"), percent)


def _sides(members: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Members outside their leader's group as columns ending in _x, and all members as _y."""
    own = [c for c in ("node", "n", "common", "root", "others", "place", "marks") if c in members.columns]
    return tuple(side.select(*keys, *[F.col(c).alias(f"{c}_{s}") for c in own])
                 for side, s in ((members.filter("outside"), "x"), (members, "y")))


def _possible(more: Column, percent: int) -> Column:
    """Whether x and y, in different groups, can be similar with `more` common shingles that their leader lacks."""
    most = F.least(F.least("common_x", "common_y") + more, "n_x", "n_y")
    return F.expr("root_x != root_y") & _enough(most, F.col("n_x"), F.col("n_y"), percent)


def _sharing_pairs(extra: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs, once for each leader, that share a shingle which their leader lacks and could be similar.

    Two sets that need k such shingles in common have one of them among all but the last k - 1 of each,
    in an order that both follow. So only the rarest ones meet. From any one in which two sets meet, they
    share no more than the smaller of what both have left, and bitmaps of all their shingles must agree.
    """
    several = extra.groupBy("leader", "shingle").agg(
        F.count(F.lit(1)).alias("sets"), F.max("outside").alias("open"), F.min("root").alias("r1"), F.max("root").alias("r2"),
    ).filter("open and r1 != r2").select("leader", "shingle", "sets")
    each = Window.partitionBy("leader", "node")
    needed = F.ceil(percent * F.col("n") / 100) - F.col("common")  # any partner shares that part of a set at least
    useful = materialize(extra.join(several, ["leader", "shingle"]).withColumns({
        "others": F.count(F.lit(1)).over(each), "place": F.row_number().over(each.orderBy("sets", "shingle")), "needed": needed,
    }).filter("others >= needed and place <= others - greatest(needed, 1) + 1"), "shared-extras")
    x, y = _sides(_marked(useful, fragments), "leader", "shingle")
    left = F.least(F.col("others_x") - F.col("place_x"), F.col("others_y") - F.col("place_y"))
    met = x.join(y, ["leader", "shingle"]).filter(_possible(left + 1, percent) & _marks_agree(percent))
    pair = [f"{c}_{s}" for s in "xy" for c in ("node", "n", "common", "root")]
    shared = met.groupBy("leader", *pair).agg((F.count(F.lit(1)) + F.min(left)).alias("most"))
    return shared.filter(_possible(F.col("most"), percent))


def _remaining_pairs(compared: DataFrame, roots: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs that met the same leader, stand in different groups and could still be similar.

    One of the two is then outside the leader's group. Their overlap is at most the smaller of their
    overlaps with the leader, plus the shingles that they share and the leader lacks. So pairs come from
    such shared shingles, and from sets so close to the leader that they need none. A set has partners
    only if enough of its shingles stand in other sets of open groups too.
    """
    state = materialize(
        compared.select(F.col("x").alias("leader"), F.col("y").alias("node"), F.col("n_y").alias("n"), "common")
        .join(roots, "node", "left").join(roots.select(F.col("node").alias("leader"), F.col("root").alias("leader_root")), "leader", "left")
        .select("leader", "node", "n", "common", F.coalesce("root", "node").alias("root"),
                (F.coalesce("root", "node") != F.coalesce("leader_root", "leader")).alias("outside")), "met-leaders")
    # an open group has a set outside the leader's group, and another one to pair it with
    several = state.groupBy("leader").agg(F.max("outside").alias("mixed"), F.min("root").alias("r1"), F.max("root").alias("r2"))
    state = state.join(several.filter("mixed and r1 != r2").select("leader"), "leader", "left_semi")
    open_fragments = fragments.join(broadcast_if_small(state.select("node").distinct()), "node", "left_semi")
    alone = (open_fragments.select("node", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min("node").alias("node"))
             .filter("sets = 1").groupBy("node").agg(F.count(F.lit(1)).alias("alone")))
    able = materialize(state.join(alone, "node", "left").filter(100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= percent * F.col("n"))
                       .drop("alone"), "open-sets")
    able = able.join(able.filter("outside").select("leader").distinct(), "leader", "left_semi")

    leaders = broadcast_if_small(able.select(F.col("leader").alias("node")).distinct())
    of_leader = fragments.join(leaders, "node", "left_semi").select(F.col("node").alias("leader"), "fragment", F.col("shingles").alias("known"))
    new = F.array_except("shingles", F.coalesce("known", F.array().cast("array<bigint>")))
    extra = materialize(fragments.join(broadcast_if_small(able), "node").join(of_leader, ["leader", "fragment"], "left").select(
        "leader", "node", "n", "common", "root", "outside", F.explode(new).alias("shingle")), "extra-shingles")

    a, b = _sides(_marked(able.filter(100 * F.col("common") >= percent * F.col("n")), fragments), "leader")
    close = a.join(b, "leader").filter(_possible(F.lit(0), percent) & _marks_agree(percent))
    sharing = _sharing_pairs(extra, fragments, percent)
    found = sharing.select("node_x", "node_y").union(close.select("node_x", "node_y"))
    return found.select(F.least("node_x", "node_y").alias("x"), F.greatest("node_x", "node_y").alias("y")).distinct()


def group_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 75) -> DataFrame:
    """key (the row's digest), doc_id, `n_shingles` and `component_id` for every row of `docs`.

    Two documents are linked when their sets of five-word shingles have at least `percent` of their
    union in common; `component_id` is the smallest doc_id reachable over links. Null ids count as
    the smallest possible id; texts without words have no shingles and are linked with nothing.
    """
    rows = keyed_texts(docs, text, doc_id).select("key", "id", "text")
    summed = materialize(rows.select("key", "id", _summary(percent)("text").alias("s")).select("key", "id", "s.*"), "shingle-sets")
    sets = materialize(
        summed.filter("n > 0").groupBy("a", "b").agg(
            F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("signatures").alias("signatures"),
            F.min("key").alias("key")).withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    pairs = materialize(_leader_pairs(sets), "leader-pairs")
    met = pairs.select(F.col("x").alias("node")).union(pairs.select("y")).distinct()
    wanted = materialize(met.join(sets.select("node", "key"), "node"), "met-keys")
    texts = rows.select("key", "text").join(broadcast_if_small(wanted), "key").dropDuplicates(["node"])
    fragments = materialize(texts.select("node", F.inline(_fragments()("text"))), "fragments")

    alike = _enough(F.col("common"), F.col("n_x"), F.col("n_y"), percent)
    compared = materialize(_overlaps(pairs, fragments, sets), "overlaps")
    links = compared.filter(alike).select("x", "y")
    roots = connected_components(links)
    remaining = materialize(_remaining_pairs(compared, roots, fragments, percent), "open-pairs")
    open_sets = remaining.select(F.col("x").alias("node")).union(remaining.select("y")).distinct()
    fragments = fragments.join(broadcast_if_small(open_sets), "node", "left_semi")
    more = materialize(_overlaps(remaining, fragments, sets).filter(alike).select("x", "y"), "links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    grouped = sets.join(roots, "node", "left").select("a", "b", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("a", "b", "component_id")
    own = F.when(F.col("id") != -(2**63), F.col("id"))
    component = F.coalesce("component_id", "id")
    return summed.join(named, ["a", "b"], "left").select(
        "key", own.alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(component != -(2**63), component).alias("component_id"))


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 75) -> DataFrame:
    """The rows of `docs`, unchanged, that have the smallest id of their group (see `group_similar`); repeated rows once."""
    others = group_similar(docs, text, doc_id, percent).filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = keyed_texts(docs, text, doc_id).join(others.select("key").distinct(), "key", "left_anti")
    return kept.dropDuplicates(["key"]).select("doc.*")
