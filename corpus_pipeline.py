"""A text corpus made ready for training, from raw documents to packed sequences.

STAGES names each step with its function of (spark, docs, folder). Every step works on what
the step before kept, stored in between; all but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import decontaminate, line_dedup, ngram_join, packing, toxicity
from courtside.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the table `labels` scores below 0.5."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels))
    return model.score(docs).filter(F.col("score") < 0.5).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each repeated line left in one of them only; `n_chars` follows the text."""
    cut = line_dedup.drop_repeated_lines(docs).select("doc.*", "kept", "n_dropped")
    changed = F.col("n_dropped") > 0
    return cut.withColumns({
        "text": F.when(changed, F.col("kept")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.char_length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")),
    }).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the table `benchmark`."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, packing.default_ranks()))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("ngram_join", without_near_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` in `folder`, each stage's result stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
