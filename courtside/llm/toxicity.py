"""Toxicity scores from a learned lexicon, misspellings included, weighed by context.

The lexicon's trie is intersected with Levenshtein automata into one deterministic
automaton, which all words of a batch walk through together. Counts of the terms found,
split by how and where they stand (exact, misspelled, inside quotation marks, close to
other terms), feed a logistic model, so quoting a term can weigh less than using it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("exact", "stems", "misspelled", "quoted", "clustered", "density")
EXACT, STEM, MISSPELLED = 1, 2, 3
QUOTES = "\"“”„«»"
#: Words of this length and more are also found with one letter wrong, missing or added.
MIN_FUZZY = 5
#: Words apart within which two terms count as standing together.
WINDOW = 12
#: Words, at most, between the marks of a quotation.
QUOTATION = 100
#: Characters handled at once; one longer text is handled alone.
CHUNK = 4_000_000


class TermAutomaton:
    """Accepts every word at most one edit from a term, and every word beginning with a stem.

    `table[state, letter class]` is the next state (0: no term can follow any more) and
    `accepts[state]` says how a word that ends there matches.
    """

    def __init__(self, terms: Iterable[str], stems: Iterable[str]):
        children: list[dict[str, int]] = [{}]
        ends: dict[int, str] = {}
        stem_nodes: set[int] = set()
        for word, is_stem in [*((t, False) for t in terms), *((s, True) for s in stems)]:
            node = 0
            for letter in word:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            if is_stem:
                stem_nodes.add(node)
            else:
                ends[node] = word

        letters = sorted({c for node in children for c in node})
        self.classes = {c: i + 1 for i, c in enumerate(letters)}  # class 0: any other letter

        def step(state: frozenset, letter: str) -> frozenset:
            after = set()
            for node, edits in state:
                child = children[node].get(letter)
                if child is not None:
                    after.add((child, edits))
                if edits == 0:
                    after.add((node, 1))
                    for other in children[node].values():
                        after.add((other, 1))
                        skipped = children[other].get(letter)
                        if skipped is not None:
                            after.add((skipped, 1))
            return frozenset(after)

        def accepted(state: frozenset) -> int:
            if any(node in ends and edits == 0 for node, edits in state):
                return EXACT
            near = {node for node, _ in state} | {c for node, e in state if e == 0 for c in children[node].values()}
            return MISSPELLED if any(n in ends and len(ends[n]) >= MIN_FUZZY for n in near) else 0

        start = frozenset({(0, 0)})
        ids, queue = {frozenset(): 0, start: 1}, [start]
        rows, accepts = [[0] * (len(letters) + 1)], [0, 0]
        stem_state = None
        while queue:
            state = queue.pop(0)
            row = []
            for letter in ["", *letters]:
                after = step(state, letter)
                if any(node in stem_nodes and edits == 0 for node, edits in after):
                    after = frozenset({"stem"})
                if after not in ids:
                    ids[after] = len(ids)
                    if after == frozenset({"stem"}):
                        stem_state = ids[after]
                        accepts.append(STEM)
                    else:
                        accepts.append(accepted(after))
                    queue.append(after)
                row.append(ids[after])
            rows.append(row)
            while queue and queue[0] == frozenset({"stem"}):  # every continuation stays accepted
                queue.pop(0)
                rows.append([stem_state] * (len(letters) + 1))
        self.table = np.array(rows, dtype=np.int32)
        self.accepts = np.array(accepts, dtype=np.int8)

    def match(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How each word codes[start:end] matches: 0, EXACT, STEM or MISSPELLED."""
        lookup = np.zeros(0x10000, dtype=np.int32)
        for letter, k in self.classes.items():
            if ord(letter) < 0x10000:
                lookup[ord(letter)] = k
        found = np.zeros(len(starts), dtype=np.int8)
        word, at, last = np.arange(len(starts)), starts.copy(), ends
        state = np.ones(len(starts), dtype=np.int32)
        while len(word):
            state = self.table[state, lookup[np.minimum(codes[at], 0xFFFF)]]
            at = at + 1
            done = at == last
            found[word[done]] = self.accepts[state[done]]
            going = ~done & (state > 0)
            word, at, last, state = word[going], at[going], last[going], state[going]
        return found


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x10000)])


def _quoted(codes: np.ndarray, starts: np.ndarray, hits: np.ndarray, doc: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether the nearest marks around each of the words `hits` open and close a quotation of bounded length.

    A mark opens towards the text it touches; one with space on both sides goes by its shape, or does both.
    """
    marks = np.flatnonzero(np.isin(codes, [ord(q) for q in QUOTES]))
    if not len(marks):
        return np.zeros(len(hits), dtype=bool)
    left, right = np.where(marks > 0, codes[marks - 1], ord("\n")), codes[marks + 1]  # a line break ends every text
    blank = lambda c: np.isin(c, [ord(s) for s in " \t\r\n\u00a0\u202f"])
    letter = lambda c: _letters()[np.minimum(c, 0xFFFF)]
    loose, tight = blank(left) & blank(right), ~blank(left) & ~blank(right)
    opening = np.where(tight, letter(right) & ~letter(left), blank(left))
    opens = np.where(loose, ~np.isin(codes[marks], [ord(q) for q in "”»"]), opening)
    closes = np.where(loose, ~np.isin(codes[marks], [ord(q) for q in "“„«"]), ~opening)
    after = np.searchsorted(marks, starts[hits])
    inside = (after > 0) & (after < len(marks))
    before, after = np.maximum(after - 1, 0), np.minimum(after, len(marks) - 1)
    same_text = (marks[before] >= firsts[doc]) & (np.searchsorted(firsts, marks[after], side="right") - 1 == doc)
    words = np.searchsorted(starts, marks)
    return inside & same_text & opens[before] & closes[after] & (words[after] - words[before] <= QUOTATION)


def _features(texts: list[str], automaton: TermAutomaton) -> tuple[np.ndarray, list[list[str]]]:
    """One row of FEATURES and the matched words for each text."""
    lowered = [t.lower() for t in texts]
    sizes = np.array([len(t) + 1 for t in lowered], dtype=np.int64)
    firsts = np.cumsum(sizes) - sizes
    codes = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    edges = np.diff(np.concatenate([[False], _letters()[np.minimum(codes, 0xFFFF)], [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    kind = automaton.match(codes, starts, ends)
    hits = np.flatnonzero(kind)
    doc = np.searchsorted(firsts, starts[hits], side="right") - 1
    quoted = _quoted(codes, starts, hits, doc, firsts)
    close = (np.diff(hits) <= WINDOW) & (np.diff(doc) == 0)
    clustered = np.concatenate([[False], close]) | np.concatenate([close, [False]]) if len(hits) else quoted
    count = lambda which: np.bincount(doc[which], minlength=len(texts)).astype(float)
    words = np.bincount(np.searchsorted(firsts, starts, side="right") - 1, minlength=len(texts))
    plain = ~quoted
    columns = [np.log1p(count(plain & (kind[hits] == k))) for k in (EXACT, STEM, MISSPELLED)]
    columns += [np.log1p(count(quoted)), np.log1p(count(clustered & plain))]
    columns.append(np.log1p(100 * count(plain & (kind[hits] != MISSPELLED)) / np.maximum(words, 1)))
    found: list[list[str]] = [[] for _ in texts]
    for d, s, e in zip(doc.tolist(), starts[hits].tolist(), ends[hits].tolist(), strict=True):
        found[d].append(lowered[d][s - int(firsts[d]):e - int(firsts[d])])
    return np.stack(columns, axis=1), found


def term_features(terms: list[str], stems: list[str]):
    """A function of a text column: a struct of FEATURES and `terms`, the matched words in order."""
    kind = ", ".join(f"{name}: double" for name in FEATURES)

    @F.arrow_udf(f"struct<{kind}, terms: array<string>>")
    def scan(text: pa.Array) -> pa.Array:
        automaton = TermAutomaton(terms, stems)
        texts = [t or "" for t in text.to_pylist()]
        parts, words, begin, size = [np.zeros((0, len(FEATURES)))], [], 0, 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= CHUNK or i == len(texts) - 1:
                part, found = _features(texts[begin:i + 1], automaton)
                parts.append(part)
                words += found
                begin, size = i + 1, 0
        values = np.concatenate(parts)
        return pa.StructArray.from_arrays(
            [*(pa.array(values[:, k]) for k in range(len(FEATURES))), pa.array(words, pa.list_(pa.string()))],
            names=[*FEATURES, "terms"])

    return scan


def learn_terms(labelled: DataFrame, min_share: float = 0.8) -> tuple[list[str], list[str]]:
    """(terms, stems) that mark label 1 in `labelled` (columns `text`, `label`).

    Words and word beginnings of four to eight letters are counted once per text and kept when
    at least `min_share` of their texts have label 1 and that is too unlikely to be chance among
    so many candidates. Near copies of a text, whose words have the same smallest value under each of
    four hashes, count once.
    """
    smallest = lambda seed: F.array_min(F.transform("words", lambda w: F.xxhash64(F.lit(seed), w)))
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.char_length(w) >= 3))
    rows = labelled.select("label", words.alias("words")).withColumn(
        "family", F.array(*map(smallest, range(4)))).groupBy("family", "label").agg(F.min("words").alias("words"))
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < total:
        return [], []
    heads = F.transform(F.sequence(F.lit(4), F.lit(8)), lambda n: F.when(
        n < F.char_length("word"), F.concat(F.substring("word", F.lit(1), n), F.lit("*"))))
    each = rows.select("label", "family", F.explode("words").alias("word"))
    candidates = each.select("label", "family", F.explode(F.array_compact(F.concat(F.array("word"), heads))).alias("term"))
    once = candidates.groupBy("term", "family", "label").agg(F.lit(1).alias("one"))
    counts = once.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits")).filter("hits >= 3")
    base, share = toxic / total, F.col("hits") / F.col("n")
    evidence = F.col("hits") * F.log(share / base) + F.when(
        share < 1, (F.col("n") - F.col("hits")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    strong = counts.filter((share >= min_share) & (share > base)).withColumn("evidence", evidence)
    tried = max(1, counts.count())
    kept = [r.term for r in strong.filter(F.col("evidence") > float(np.log(tried))).select("term").collect()]
    stems: list[str] = []
    for stem in sorted((t[:-1] for t in kept if t.endswith("*")), key=lambda s: (len(s), s)):
        if not stem.startswith(tuple(stems)):
            stems.append(stem)
    return sorted(t for t in kept if not t.endswith("*")), stems


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic model over its features; without a model every score is `prior`."""

    terms: list[str]
    stems: list[str]
    model: LogisticRegressionModel | None
    prior: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """One row per row of `docs`: `doc` (its columns as a struct), `score` (0 to 1) and `terms` found.

        Null and empty texts score like any text without terms.
        """
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                           term_features(self.terms, self.stems)(F.col(text)).alias("found"))
        if self.model is None:
            return rows.select("doc", F.lit(self.prior).alias("score"), "found.terms")
        return rows.select("doc", self._probability(F.col("found")).alias("score"), "found.terms")

    def _probability(self, found: Column) -> Column:
        margin = sum((float(w) * found[name] for name, w in zip(FEATURES, self.model.coefficients, strict=True)),
                     F.lit(float(self.model.intercept)))
        return 1 / (1 + F.exp(-margin))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000) -> DataFrame:
    """`text` and `label` of at most `max_rows` labelled documents, chosen by a hash of their id.

    Ids without a label are left out; an id labelled more than once takes its largest label.
    """
    once = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    chosen = once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label")


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn lexicon and weights from `labelled` (columns `text`, `label` 0 or 1), a sample of bounded size."""
    labelled = labelled.persist()
    terms, stems = learn_terms(labelled)
    total, toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    prior = (toxic + 1) / (total + 2)
    model = None
    if terms or stems:
        found = labelled.select("label", term_features(terms, stems)(F.col("text")).alias("found")).select(
            "label", *[f"found.{name}" for name in FEATURES])
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)
        model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50).fit(rows.select("label", "features"))
    labelled.unpersist()
    return ToxicityModel(terms, stems, model, prior)
