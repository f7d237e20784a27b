"""Licence notices found through a positional index of rare licence words.

Every licence template is indexed under the rarest word of its mandatory key phrase (highest
inverse document frequency over the corpus), with that word's position. A file's words are looked
up in the index once, however many templates it holds; each place of an indexed word, minus its
position in the template, proposes where the template would start. The second-rarest word must
stand at its own relative position, and then the key phrase is verified word for word.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII that is neither a digit nor a lower-case letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence `label`, its wording, and the mandatory `key` phrase at the wording's start."""

    label: str
    wording: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.wording.split()


def _phrase(label: str, wording: str) -> Template:
    return Template(label, wording, wording)


#: Short notices, reported place by place.
NOTICES = (
    _phrase("mit", "under the mit license"),
    _phrase("apache-2", "apache license version 2"),
    _phrase("cc-by-nc", "cc by nc"),
)

#: Further wordings of well-known licences.
WORDINGS = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted free of charge to any person obtaining"),
    Template("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy",
             "permission is hereby granted free of charge to any person or organization"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification",
             "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify and or distribute"),
    Template("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose",
             "permission to use copy modify and distribute this software and its documentation"),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable",
             "this software is provided as is without any express or implied warranty"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "this is free and unencumbered software"),
    _phrase("gpl", "gnu general public license"),
    _phrase("lgpl", "gnu lesser general public license"),
    _phrase("agpl", "gnu affero general public license"),
    _phrase("gfdl", "gnu free documentation license"),
    _phrase("mpl-2", "mozilla public license version 2"),
    _phrase("epl", "eclipse public license"),
    _phrase("cddl", "common development and distribution license"),
    _phrase("ofl", "sil open font license"),
    _phrase("odbl", "open database license"),
    _phrase("cc-by-sa", "cc by sa"),
    _phrase("cc-by-nd", "cc by nd"),
    _phrase("cc-by", "creative commons attribution"),
    _phrase("cc0", "cc0 1 0 universal"),
)

_POSTING = ("label string, notice boolean, at int, second_at int, second string, key array<string>, "
            "wording array<string>, weights array<double>")


def spaced_words(text: Column) -> Column:
    """The words of `text`, lower-cased, each followed by one blank, after one leading blank."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " ")),
                    F.lit(" "))


def words_of(text: Column) -> Column:
    """The words of `text`, lower-cased: runs of digits, ASCII letters and non-ASCII characters."""
    return F.array_remove(F.split(F.btrim(spaced_words(text)), " "), "")


def inverse_frequencies(docs: DataFrame, words: Sequence[str], text: str = "text") -> dict[str, float]:
    """log((1 + documents) / (1 + documents with the word)) for the given licence words, over all of `docs`."""
    # every document also counts once for the empty word, which no text has
    present = F.array_append(F.array_intersect(words_of(F.col(text)), F.lit(list(words))), F.lit(""))
    counts = dict(docs.select(F.explode(present).alias("word")).groupBy("word").count().collect())  # one row a licence word
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in words}


def positional_index(notices: Sequence[Template], wordings: Sequence[Template], idf: dict[str, float]) -> dict[str, list[dict]]:
    """For the rarest key word of every template: the template, the word's position and the next rarest one's."""
    index = defaultdict(list)
    for template in (*notices, *wordings):
        words, key = template.words, template.key.split()
        order = sorted(range(len(key)), key=lambda i: (-idf[key[i]], i))
        first, second = order[0], order[min(1, len(order) - 1)]
        total = sum(idf[w] + 1e-9 for w in words)
        index[key[first]].append({
            "label": template.label, "notice": template in notices, "at": first, "second_at": second, "second": key[second],
            "key": key, "wording": words, "weights": [(idf[w] + 1e-9) / total for w in words]})
    return dict(index)


def _found(index: dict[str, list[dict]]) -> Column:
    """Every place in the array `words` where a template of `index` stands: label, notice, start and share.

    `share` is the part of the wording, weighted by word rarity, that stands at its place.
    """
    postings = F.from_json(F.lit(json.dumps(index)), f"map<string, array<struct<{_POSTING}>>>")
    word = lambda i: F.get("words", i)

    def proposed(i: Column) -> Column:
        return F.transform(F.element_at(postings, word(i)), lambda t: F.struct((i - t["at"]).alias("start"), t.alias("t")))

    def stands(place: Column) -> Column:
        start, t = place["start"], place["t"]
        return ((start >= 0) & (word(start + t["second_at"]) == t["second"])
                & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size(t["key"])) == t["key"]))

    def described(place: Column) -> Column:
        start, t = place["start"], place["t"]
        share = F.aggregate(F.sequence(F.lit(0), F.size(t["wording"]) - 1), F.lit(0.0), lambda total, k: total + F.when(
            word(start + k) == F.get(t["wording"], k), F.get(t["weights"], k)).otherwise(0.0))
        return F.struct(t["label"].alias("label"), t["notice"].alias("notice"), start.cast("long").alias("start"), share.alias("share"))

    indexed = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: word(i).isin(*index))
    places = F.transform(F.filter(F.flatten(F.transform(indexed, proposed)), stands), described)
    none = F.array().cast("array<struct<label:string,notice:boolean,start:bigint,share:double>>")
    return F.when(F.arrays_overlap("words", F.lit(list(index))), places).otherwise(none)


def scan_licenses(docs: DataFrame, text: str = "text", notices: Sequence[Template] = NOTICES,
                  wordings: Sequence[Template] = WORDINGS) -> DataFrame:
    """One row per row of `docs`: `doc` (its columns as a struct), `n_words`, `notices`
    (array of label and start word for every place of a short notice), `labels` (all distinct
    labels, sorted) and `score` (best share of a licence's wording found, 0 without any).

    Words are runs of digits, ASCII letters in any case and non-ASCII characters. Null and
    empty texts have no words, no labels and score 0.
    """
    idf = inverse_frequencies(docs, sorted({w for t in (*notices, *wordings) for w in t.words}), text)
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), words_of(F.col(text)).alias("words"))
    placed = split.select("doc", F.size("words").cast("long").alias("n_words"), _found(positional_index(notices, wordings, idf)).alias("found"))
    return placed.select(
        "doc", "n_words",
        F.transform(F.filter("found", lambda p: p["notice"]), lambda p: F.struct(p["label"], p["start"])).alias("notices"),
        F.array_sort(F.array_distinct(F.transform("found", lambda p: p["label"]))).alias("labels"),
        F.least(F.coalesce(F.array_max(F.transform("found", lambda p: p["share"])), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
