"""Spelling variants: words one letter apart, each led back to its most common spelling.

Words within one error of each other share their first or their last half, so the vocabulary is
dealt into buckets by hashes of both halves. Each bucket has a bit-sliced index: for every
position and letter, a set of bits says which words have that letter there. All words of a
bucket then run through it together: at every position, shifts by one place and a few bitwise
operations carry on the sets of words reached without an error and with one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

RUN = re.compile("[a-zÀ-ÿ]+")
#: Distinct words held by a task before it hands over their counts.
HELD = 300_000
#: Words of a bucket on average, and at most before it is parted.
BUCKET, BLOCK = 2048, 4096
#: Words that run through an index at once.
TOGETHER = 1024


def _word_counts(min_chars: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in RUN.findall((text.as_py() or "").encode().lower().decode()) if len(w) >= min_chars)
                if len(counts) > HELD:
                    yield pack()
                    counts.clear()
        yield pack()

    return count


def vocabulary(texts: DataFrame, text: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """`word` and `n`, its occurrences, for runs of Latin letters with A-Z lower-cased."""
    counts = texts.select(F.col(text)).mapInArrow(_word_counts(min_chars), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _halves(word: Column, min_chars: int) -> Column:
    """The keys under which a word meets others: `key` of one half and, for a last half, `first` of the other.

    Of two words one error apart, the length of the shorter one (`shorter`) decides what half is.
    """
    keys = []
    for shorter in (F.char_length(word), F.char_length(word) - 1):
        half = F.floor(shorter / 2).cast("int")
        first = F.xxhash64(F.lit(0), shorter, F.substring(word, F.lit(1), half))
        last = F.xxhash64(F.lit(1), shorter, F.right(word, half))
        fits = shorter >= min_chars
        keys += [F.when(fits, F.struct(shorter.alias("shorter"), first.alias("key"), F.lit(None).cast("long").alias("first"))),
                 F.when(fits, F.struct(shorter.alias("shorter"), last.alias("key"), first.alias("first")))]
    return F.array_compact(F.array(*keys))


def _buckets(words: DataFrame, min_chars: int) -> DataFrame:
    """Every word in the buckets of its halves. A bucket with too many words is cut into blocks, and each pair of them is a bucket."""
    number = -(-4 * words.count() // BUCKET) or 1
    keyed = words.select("word", "n", F.inline(_halves(F.col("word"), min_chars))).withColumn("bucket", F.pmod("key", F.lit(number)))
    blocks = keyed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    other = keyed.join(blocks, "bucket").select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return other.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "word", "n", "shorter", "key", "first")


class LetterIndex:
    """Bits of the words that have a letter at a position, made for one position at a time."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.lengths) - self.lengths
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet, self.letters = np.unique(letters, return_inverse=True)
        self.width = -(-len(words) // 64)

    def bits(self, words: np.ndarray) -> np.ndarray:
        """Rows of flags, one per word, as 64-bit numbers."""
        padded = np.zeros((*words.shape[:-1], self.width * 64), bool)
        padded[..., :words.shape[-1]] = words
        return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)

    def at(self, position: int) -> np.ndarray:
        """For each letter of the alphabet, the words that have it at `position`."""
        flags = np.zeros((len(self.alphabet), len(self.lengths)), bool)
        words = np.flatnonzero(self.lengths > position) if position >= 0 else []
        flags[self.letters[self.starts[words] + position] if len(words) else [], words] = True
        return self.bits(flags)


def near_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(i, j) of all words that differ by exactly one inserted, deleted or replaced letter, in both orders."""
    index = LetterIndex(words)
    order = np.argsort(-index.lengths, kind="stable")
    pairs = [_run_through(index, order[at:at + TOGETHER]) for at in range(0, len(words), TOGETHER)]
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


def _run_through(index: LetterIndex, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words near each of `queries`, which come longest first.

    After i letters: `equal` holds words that start with them, `replaced` those with one other letter,
    `longer` those with one letter more and `shorter` those with one less.
    """
    lengths = index.lengths[queries]
    equal = np.full((len(queries), index.width), 2**64 - 1, np.uint64)
    replaced, shorter, longer = np.zeros_like(equal), np.zeros_like(equal), equal.copy()
    before, here, after = index.at(-2), index.at(-1), index.at(0)
    found_i, found_j = [], []
    for i in range(int(lengths[0])):
        active = int(np.searchsorted(-lengths, -i, side="left"))  # queries longer than i
        equal, replaced, longer, shorter = (s[:active] for s in (equal, replaced, longer, shorter))
        before, here, after = here, after, index.at(i + 1)
        letter = index.letters[index.starts[queries[:active]] + i]
        same = here[letter]
        replaced = (replaced & same) | (equal & ~same)
        shorter = (shorter & before[letter]) | equal
        equal = equal & same
        longer = (longer & after[letter]) | equal
        done = int(np.searchsorted(-lengths, -(i + 1), side="left"))  # the rest end here
        if done < active:
            size = lambda n: index.bits(index.lengths == n)
            near = (replaced[done:] & size(i + 1)) | (longer[done:] & size(i + 2)) | (shorter[done:] & size(i))
            rows, hits = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
            found_i.append(queries[done + rows])
            found_j.append(hits)
    return np.concatenate(found_i), np.concatenate(found_j)


def _pairs(bucket: pa.Table) -> pa.Table:
    """`word`, `near` and `near_n` of near words that meet here; each pair has only one bucket in which it counts."""
    column = lambda name: bucket[name].to_numpy()
    i, j = near_words(bucket["word"].to_pylist())
    first = bucket["first"].fill_null(0).to_numpy()
    by_last = bucket["first"].is_valid().to_numpy()
    lengths = pc.utf8_length(bucket["word"]).to_numpy()
    meet = (column("key")[i] == column("key")[j]) & (column("shorter")[i] == np.minimum(lengths[i], lengths[j]))
    meet &= ~(by_last[i] & (first[i] == first[j]))
    # in a pair of blocks, words of one block meet only when the block is paired with itself
    meet &= (column("own")[i] != column("own")[j]) | (column("low")[i] == column("high")[i])
    i, j = i[meet], j[meet]
    return pa.table({"word": bucket["word"].take(pa.array(i)), "near": bucket["word"].take(pa.array(j)), "near_n": bucket["n"].take(pa.array(j))})


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last word on its way from form to form. Ways double in each round, and each step doubles
    a word's count at least, so the rounds are few."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(texts: DataFrame, text: str = "text", min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of `texts`.

    Words are runs of Latin letters (A-Z lower-cased) of at least `min_chars` letters and `min_count`
    occurrences. `n_near` words differ from it by one letter inserted, deleted or replaced. The most
    frequent of these (ties: the first in code-point order) is its `form` if it occurs at least `ratio`
    times as often. `root` is where following the forms ends, the word itself without one. Null and
    empty texts have no words.
    """
    words = materialize(vocabulary(texts, text, min_chars, min_count), "vocabulary")
    pairs = _buckets(words, min_chars).groupBy("bucket", "low", "high").applyInArrow(_pairs, "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), F.col("near")))
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.fewer") >= ratio * F.col("n")
    judged = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.fewer")).alias("form_n")), "forms")
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
