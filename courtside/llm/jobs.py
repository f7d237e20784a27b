"""Corpus jobs over a folder of tables: each reads its whole table and returns one row per result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    clustering, decontaminate, licenses, line_dedup, main_text, neighbours, ngram_join, packing, sharding, suffix_dedup, toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication leaves of every document: line counts and a checksum of the text."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: places, first and last place, labels and score."""
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.transform("notices", lambda n: n["start"])
    named = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["label"])))
    return found.select(
        "doc.doc_id", "n_words", F.size("notices").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), packing.default_ranks())
    return packing.pack(pieces)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item found in it."""
    found = decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "n_shingles", "containment")


#: Rows whose id falls in this remainder of a checksum are never learned from.
FOLDS, HELD_OUT = 5, 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths of the ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
    labels = _table(spark, folder, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels))
    scored = model.score(docs).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, searched among all vectors."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    found = ngram_join.group_similar(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """What exact substring deduplication leaves of every document: byte counts and a checksum."""
    cut = suffix_dedup.drop_repeated_substrings(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among 40 after five rounds of k-means, with the clusters' inertia and centroid checksums."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centroids = clustering.cluster_vectors(_table(spark, folder, "embeddings"), order)
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    checksum = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    facts = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), checksum(c)) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes, parted by language and length."""
    docs = _table(spark, folder, "documents")
    placed = sharding.shard_documents(docs, [F.col("lang"), F.log1p("n_chars")], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
