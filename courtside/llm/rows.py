"""Identity of table rows, for operators that join results back to their input.

Ids can be null or repeated, so joins use a digest of id and text: equal rows
then get equal results, and each input row appears once in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest(*columns: Column) -> Column:
    """128 bits over `columns`, nulls told apart from empty strings."""
    marked = [part for c in columns for part in (c.isNull(), c)]
    return F.struct(F.xxhash64(*marked).alias("a"), F.xxhash64(F.lit(1), *marked).alias("b"))


def keyed_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: `doc` (all input columns as one struct, safe from
    name clashes), `id` (null counts as the smallest id), `text` (null counts as empty)
    and `key`, the row's digest."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        digest(F.col(doc_id), F.col(text)).alias("key"),
    )


def broadcast_if_small(table: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """`table`, marked for broadcast when it has at most `max_rows` narrow rows; else joined by shuffle."""
    return F.broadcast(table) if table.count() <= max_rows else table
