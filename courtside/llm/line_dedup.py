"""Removal of lines that repeat across many documents.

Lines are exploded with their positions, normalised and hashed; a hash seen in
enough documents is dropped everywhere but in one of them, and each text is put
together again from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import keyed_texts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hashed_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """key, id, pos and the 128-bit hash (h1, h2) of every line long enough to be judged."""
    lines = rows.select("key", "id", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    stripped = lines.select("key", "id", "pos", F.btrim("line", F.lit(BLANKS)).alias("line"))
    norm = F.translate("line", UPPER, LOWER)
    return stripped.filter(F.char_length("line") >= min_chars).select(
        "key", "id", "pos", F.xxhash64(norm).alias("h1"), F.xxhash64(F.lit(1), norm).alias("h2"))


def repeated_lines(hashed: DataFrame, min_docs: int) -> DataFrame:
    """h1, h2 and `keeper` (largest id) of every line found in at least `min_docs` documents.

    Lines are first reduced to one row per line and document, spread over both,
    so that a line found everywhere never gathers in one task.
    """
    per_doc = hashed.groupBy("h1", "h2", "id").agg(F.count(F.lit(1)).alias("n"))
    return (per_doc.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keeper"))
            .filter(F.col("docs") >= min_docs).select("h1", "h2", "keeper"))


def _without(lines: Column, dropped: Column) -> Column:
    """`lines` without the sorted 0-based positions `dropped`: the runs between them, joined."""
    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    runs = F.transform(
        F.sequence(F.lit(1), F.size(cuts) - 1),
        lambda i: F.slice(lines, F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1))
    return F.flatten(runs)


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per row of `docs`: `doc` (its columns as a struct), `kept` (the text left),
    `n_lines` (before dropping) and `n_dropped`.

    Two lines are the same when they agree after stripping ASCII blanks and lower-casing
    A-Z. A line of at least `min_chars` characters found in at least `min_docs` different
    ids stays only in the largest of them, at all its places there. Null and empty texts
    are one empty line; a null id counts as the smallest id; repeated rows are one document.
    """
    rows = keyed_texts(docs, text, doc_id)
    hashed = _hashed_lines(rows, min_chars)
    dropped = (hashed.join(repeated_lines(hashed, min_docs), ["h1", "h2"])
               .filter(F.col("id") != F.col("keeper"))
               .groupBy("key").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))
    lines = _lines(F.col("text"))
    joined = rows.join(dropped, "key", "left")
    return joined.select(
        "doc",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(_without(lines, F.col("dropped")), "\n")).alias("kept"),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
