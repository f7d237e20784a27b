import math
import random
import re

from courtside.llm import licenses
from courtside.llm.licenses import NOTICES, WORDINGS, Template

SCHEMA = "doc_id long, text string, words string, found int"  # the last two clash with names used inside


def plain_words(text):
    return [w for w in re.split(licenses.SEPARATORS, (text or "").lower()) if w]


def plain_scan(texts, notices, wordings):
    """Every template tried at every word of every text."""
    split = [plain_words(t) for t in texts]
    known = [*notices, *wordings]
    idf = {w: math.log((1 + len(split)) / (1 + sum(w in words for words in split))) + 1e-9 for t in known for w in t.words}
    for words in split:
        places, labels, score = [], set(), 0.0
        for template in known:
            key, wording = template.key.split(), template.words
            for start in range(len(words)):
                if words[start:start + len(key)] == key:
                    labels.add(template.label)
                    same = sum(idf[w] for w, v in zip(wording, words[start:], strict=False) if w == v)
                    score = max(score, same / sum(idf[w] for w in wording))
                    if template in notices:
                        places.append((template.label, start))
        yield len(words), sorted(places), sorted(labels), score


def made_up_templates(n, rng):
    """Invented licences whose wordings share most of their words."""
    for i in range(n):
        words = [*rng.choices(["grant", "use", "copy", "the", "software", "notice"], k=8), f"made{i % 40}"]
        rng.shuffle(words)
        yield Template(f"made-up-{i}", " ".join(words), " ".join(words[:rng.randint(1, 9)]))


def check(spark, texts, notices, wordings):
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, notices=notices, wordings=wordings).select(
        "doc.doc_id", "n_words", "notices", "labels", "score").collect()}
    assert len(found) == len(texts)
    for i, (n, places, labels, score) in enumerate(plain_scan(texts, notices, wordings)):
        row = found[i]
        assert (row.n_words, sorted(map(tuple, row.notices)), row.labels) == (n, places, labels), texts[i]
        assert math.isclose(row.score, score, abs_tol=1e-9)


def test_notices_match_a_scan_of_every_word(spark):
    rng = random.Random(5)
    filler = lambda: " ".join(rng.choices(["under", "the", "license", "cc", "by", "version", "gnu", "plain", "é"], k=30))
    texts = [f"{filler()}\n{t.wording.upper()}, {filler()}" for t in (*NOTICES, *WORDINGS)]
    texts += [" ".join(t.words[:-2]) for t in WORDINGS]
    texts += [None, "", "...", "cc by", "by nc cc by nc cc-by-nc", "nc", "under the MIT license " * 500, texts[0]]
    check(spark, texts, NOTICES, WORDINGS)


def test_many_templates_with_common_words(spark):
    rng = random.Random(6)
    templates = list(made_up_templates(120, rng))
    texts = [" ".join(rng.choice(templates).wording for _ in range(4)) for _ in range(40)]
    check(spark, texts, templates[:20], templates[20:])
