"""Benchmark items that stand inside training documents.

An item is far shorter than the documents that may quote it, so similarity of whole sets says
little; what counts is how much of the item a document contains. Items are partitioned by size,
and each gets a MinHash sketch: its smallest shingle hashes, as many as its size class needs so
that a document holding enough of the item must hold one of them. Documents that hold a sketch
hash are candidates, and the exact share of the item's shingles in the document decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.licenses import spaced_words
from courtside.llm.rows import broadcast_if_small, keyed_texts
from courtside.session import materialize

SHINGLE = 5


def _words(text: Column) -> Column:
    spaced = spaced_words(text)
    return F.when(spaced == "  ", F.array().cast("array<string>")).otherwise(F.split(F.btrim(spaced), " "))


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of `size` words, repeats included; none when there are fewer words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(size), *[F.get(words, i + k) for k in range(size)]))


def sketch_items(items: DataFrame, threshold: float, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """item_id, words per shingle (`width`), distinct shingles (`shingles`) and `sketch` of every item with words.

    Sizes are partitioned by powers of two. A document holding a share `threshold` of n shingles
    misses at most n - ceil(threshold n), so one of any n - ceil(threshold n) + 1 must be in it;
    the class's largest n sets the length of the sketch for the class.
    """
    worded = items.select(F.col(item_id).alias("item_id"), _words(F.col(text)).alias("words")).filter(F.size("words") > 0)
    shingled = worded.select(
        "item_id", F.least(F.size("words"), F.lit(SHINGLE)).alias("width"),
        F.array_sort(F.array_distinct(F.when(F.size("words") >= SHINGLE, _shingles(F.col("words"), SHINGLE)).otherwise(
            F.coalesce(*[F.when(F.size("words") == n, _shingles(F.col("words"), n)) for n in range(1, SHINGLE)],
                       F.array().cast("array<bigint>"))))).alias("shingles")).distinct()
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    length = (largest - F.ceil(largest * threshold) + 1).cast("int")
    return shingled.withColumn("sketch", F.slice("shingles", 1, F.greatest(length, F.lit(1))))


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id",
               threshold: float = 0.75) -> DataFrame:
    """`key` (the document's row digest), doc_id, item_id, n_shingles and `containment` of every
    document that holds at least `threshold` of an item's distinct five-word shingles.

    Words are runs of digits, ASCII letters in any case and non-ASCII characters. An item of fewer
    than five words is one shingle; one without words is found nowhere. Null and empty texts hold
    nothing, and repeated rows of either table give one result.
    """
    sketched = materialize(sketch_items(items, threshold), "benchmark-items")
    widths = sorted(r.width for r in sketched.select("width").distinct().collect())  # at most 1 to 5
    rows = keyed_texts(docs, text, doc_id).filter(F.char_length("text") > 0).select(
        "key", F.col(f"doc.`{doc_id}`").alias("doc_id"), "text")
    if not widths:
        widths = [SHINGLE]
    held = lambda words: F.concat(*[_shingles(words, w) for w in widths])

    worded = rows.select("key", _words(F.col("text")).alias("words"))
    probes = worded.select("key", F.explode(held(F.col("words"))).alias("hash"))
    sketches = sketched.select("item_id", F.explode("sketch").alias("hash"))
    candidates = materialize(
        probes.join(broadcast_if_small(sketches), "hash").select("key", "item_id").distinct()
        .groupBy("key").agg(F.collect_list("item_id").alias("items")), "leak-candidates")

    checked = rows.join(candidates, "key").select("key", "doc_id", "items", _words(F.col("text")).alias("words")).select(
        "key", "doc_id", "items", F.array_distinct(held(F.col("words"))).alias("held"))
    pairs = checked.select("key", "doc_id", "held", F.explode("items").alias("item_id"))
    n = F.size("shingles")
    return (pairs.join(broadcast_if_small(sketched.select("item_id", "shingles"), 50_000), "item_id")
            .select("key", "doc_id", "item_id", n.cast("long").alias("n_shingles"),
                    (F.size(F.array_intersect("held", "shingles")) / n).alias("containment"))
            .filter(F.col("containment") >= threshold).distinct())


def drop_leaking(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 threshold: float = 0.75) -> DataFrame:
    """The rows of `docs`, unchanged, that hold no benchmark item (see `find_leaks`)."""
    leaking = find_leaks(docs, items, text, doc_id, threshold).select("key").distinct()
    return keyed_texts(docs, text, doc_id).join(leaking, "key", "left_anti").select("doc.*")
