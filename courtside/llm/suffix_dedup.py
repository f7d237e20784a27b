"""Removal of byte strings that already stand in an earlier document.

A suffix array over every byte would be many times the corpus, so suffixes are thinned out
first. Each window of LENGTH bytes is named by the smallest hash among its 16-byte substrings;
neighbouring windows mostly share that name, and equal windows always do. A run of windows
whose whole text also stands in an earlier document is settled at once, and one whose name
occurs nowhere else has no copy. Only the runs in between are cut out of their texts, each
byte once, range-partitioned at sampled splitters, and sorted there window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.rows import keyed_texts
from courtside.llm.shingles import mix
from courtside.session import materialize

LENGTH, GRAM = 50, 16
#: Runs or windows, about, that Python hands over at a time.
CHUNK = 200_000
_STEPS = [np.uint64(s) for s in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]

#: The parts of a run are weighted by powers of this number, so that their order counts; and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WEIGHTS = np.array([pow(_BASE, i, 2**64) for i in range(1, -(-LENGTH // 8) + 1)], np.uint64)


def window_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """(name, content hash, first window, windows) of each run of windows in `text` with the same name.

    Only text that repeats itself, such as a ruled line, has longer runs than LENGTH - GRAM + 1 windows. They are
    cut into runs of that size, which are equal among each other, however long the line is.
    """
    grams = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    for power, step in enumerate(_STEPS):  # hashes of 2, 4, 8 and 16 bytes
        width = 1 << power
        grams = grams[:-width] * step + (grams[width:] ^ (grams[width:] >> np.uint64(29)))
    grams = mix(grams)
    names, covered, wanted = grams, 1, LENGTH - GRAM + 1
    while covered < wanted:
        shift = min(covered, wanted - covered)
        names = np.minimum(names[:-shift], names[shift:])
        covered += shift
    starts = np.flatnonzero(np.diff(names, prepend=~names[:1]))
    parts = -(-np.diff(starts, append=len(names)) // wanted)
    starts = np.repeat(starts - (np.cumsum(parts) - parts) * wanted, parts) + np.arange(parts.sum()) * wanted
    counts = np.diff(starts, append=len(names))
    power, inverse = (np.multiply.accumulate(np.full(len(grams), base, np.uint64)) for base in (_BASE, _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * power, dtype=np.uint64)])
    content = mix((sums[starts + counts - 1 + wanted] - sums[starts]) * inverse[starts] + counts.astype(np.uint64))
    return names[starts].view(np.int64), content.view(np.int64), starts, counts


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["name", "content", "start", "count", "id", "row"]
    pack = lambda parts: pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names=names)
    for batch in batches:
        parts, held = [], 0
        for doc, row, text in zip(*batch.columns, strict=True):
            data = text.as_py().encode("utf-8", "surrogatepass")
            if len(data) >= LENGTH:
                name, content, start, count = window_runs(data)
                parts.append([name, content.astype(np.int32), start, count, np.full(len(name), doc.as_py()), np.full(len(name), row.as_py())])
                held += len(name)
            if held >= CHUNK:
                yield pack(parts)
                parts, held = [], 0
        if parts:
            yield pack(parts)


def _settle(runs: DataFrame) -> DataFrame:
    """Runs with an earlier copy (`name` is null), and those that may share some windows with another run.

    `crowded` marks names with more open windows than one task should compare. All rows of a name meet
    in one partition, where Spark sorts and spills them. A document has a passage's name about once beside
    one run for every 18 bytes, so even a passage of a third of all documents is a small part of all runs.
    """
    copies, named = Window.partitionBy("name", "content"), Window.partitionBy("name")
    judged = runs.repartition("name").withColumn("first", F.min("id").over(copies)).select(
        "*", F.min("first").over(named).alias("low"), F.max("id").over(named).alias("high"),
        (F.min("content").over(named) < F.max("content").over(named)).alias("mixed"),
        F.sum(F.when(F.col("id") == F.col("first"), F.col("count"))).over(named).alias("open"))
    copied = F.col("id") > F.col("first")
    return judged.filter(F.col("low") < F.col("high")).filter(copied | F.col("mixed")).select(
        "id", "row", "start", "count", F.when(~copied, F.col("name")).alias("name"),
        (~copied & (F.col("open") > CHUNK)).alias("crowded"))


def _words(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The windows of `data` at `places`, as rows of eight-byte numbers."""
    windows = np.zeros((len(places), -(-LENGTH // 8) * 8), np.uint8)
    windows[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[places]
    return windows.view(np.uint64)


def _pieces(text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts the open runs out of column `text` of `doc`; windows of a crowded name each get a key of their own."""
    names = ["key", "piece", "id", "row", "start"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            bodies = batch.column("doc").field(text).cast(pa.binary())
            for doc, row, body, runs in zip(batch.column("id"), batch.column("row"), bodies, batch.column("runs"), strict=True):
                data = body.as_py()
                for run in runs.as_py():
                    start, count = run["start"], run["count"]
                    if run["crowded"]:
                        words = _words(np.frombuffer(data, np.uint8), np.arange(start, start + count))
                        keys = mix((words * _WEIGHTS).sum(axis=1, dtype=np.uint64)).view(np.int64).tolist()
                        parts += [(key, data[i:i + LENGTH], doc.as_py(), row.as_py(), i) for i, key in enumerate(keys, start)]
                    else:
                        parts.append((run["name"], data[start:start + count + LENGTH - 1], doc.as_py(), row.as_py(), start))
                    held += count
                    if held >= CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts, strict=True)], names=names)
                        parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts, strict=True)], names=names)

    return cut


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows that equal one of a smaller id, from pieces sorted by key and id.

    Of the pieces read before, only the different windows of the last key are held.
    """
    last, seen, seen_ids = None, np.zeros((0, -(-LENGTH // 8)), np.uint64), np.zeros(0, np.int64)
    for whole in batches:
        sizes = np.cumsum(pc.binary_length(whole.column("piece")).to_numpy() - (LENGTH - 1))
        cuts = np.searchsorted(sizes, np.arange(CHUNK, sizes[-1], CHUNK)) if len(sizes) else []
        for begin, end in pairwise(np.unique([0, *cuts, whole.num_rows])):
            batch = whole.slice(begin, end - begin)
            keys, ids, rows, starts = (batch.column(c).to_numpy() for c in ("key", "id", "row", "start"))
            pieces = batch.column("piece").to_pylist()
            lengths = np.array([len(p) for p in pieces])
            counts = lengths - (LENGTH - 1)
            owner = np.repeat(np.arange(len(pieces)), counts)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            found = _words(np.frombuffer(b"".join(pieces), np.uint8), (np.cumsum(lengths) - lengths)[owner] + within)
            if keys[0] != last:
                seen, seen_ids = seen[:0], seen_ids[:0]
            words, docs = np.concatenate([seen, found]), np.concatenate([seen_ids, ids[owner]])
            order = np.lexsort(words.T)  # stable, so equal windows stay in the order of their ids
            fresh = np.ones(len(order), bool)
            fresh[1:] = (words[order[1:]] != words[order[:-1]]).any(axis=1)
            firsts = order[fresh]
            gone = np.zeros(len(order), bool)
            gone[order] = docs[order] > docs[firsts][np.cumsum(fresh) - 1]

            last, old = keys[-1], len(seen)
            held = firsts[np.concatenate([np.full(old, keys[0]), keys[owner]])[firsts] == last]
            seen, seen_ids = words[held], docs[held]
            marks = np.flatnonzero(gone[old:])
            heads = np.flatnonzero((np.diff(marks, prepend=-2) > 1) | (within[marks] == 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (ids[owner[marks[heads]]], rows[owner[marks[heads]]], (starts[owner] + within)[marks[heads]],
                                       np.diff(heads, append=len(marks)))], names=["id", "row", "start", "count"])


def _spans(runs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(starts, counts) of each row's runs; a null row has none."""
    flat = runs.flatten()
    starts, counts = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "count"))
    ends = np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    for begin, end in zip([0, *ends[:-1]], ends, strict=True):
        yield starts[begin:end], counts[begin:end]


def _cut(text: pa.Array, runs: pa.Array) -> pa.Array:
    rows = []
    for body, (starts, counts) in zip(text, _spans(runs), strict=True):
        data = body.as_py()
        change = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + counts + LENGTH - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes() if spans else data
        rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans, "kept": kept})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def drop_repeated_substrings(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of `docs`: `doc` (its columns as a struct), `kept` (the UTF-8 bytes left),
    `n_bytes` (before), `n_removed` and `n_spans` (maximal runs removed).

    A byte goes when any string of 50 bytes that covers it also starts in a document with a smaller
    id. All strings are judged on the input. Null texts are empty, null ids count as the smallest id,
    and documents with the same id never take anything from each other.
    """
    rows = keyed_texts(docs, text, doc_id).withColumn("row", F.col("key.a"))
    runs = rows.select("id", "row", "text").mapInArrow(
        _runs, "name long, content int, start long, count long, id long, row long")
    settled = materialize(_settle(runs), "window-runs")

    lists = lambda t, *columns: t.groupBy("id", "row").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    placed = rows.select("doc", "id", "row").repartition("id", "row")  # shuffled once for both joins
    open_runs = lists(settled.filter("name is not null"), "name", "start", "count", "crowded")
    pieces = placed.join(open_runs, ["id", "row"]).mapInArrow(
        _pieces(text), "key long, piece binary, id long, row long, start long")
    repeats = pieces.repartitionByRange("key").sortWithinPartitions("key", "id").mapInArrow(
        _repeats, "id long, row long, start long, count long")
    copied = settled.filter("name is null").select("id", "row", "start", "count")
    covered = lists(copied.union(repeats), "start", "count")
    cut = F.arrow_udf(_cut, "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    body = F.coalesce(F.col("doc").getField(text), F.lit("")).cast("binary")
    return placed.join(covered, ["id", "row"], "left").select("doc", cut(body, "runs").alias("cut")).select("doc", "cut.*")
