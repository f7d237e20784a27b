"""k-means, sharding and spelling variants against plain versions, on small tables made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import clustering, sharding, variants


def made_up_vectors(seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, 64))
    rows = [(i, (centres[i % 9] + 0.4 * rng.normal(size=64)).astype(np.float32).tolist(), 1.0) for i in range(700)]
    odd = [(700, None), (701, [0.5] * 63), (702, [None] + [0.1] * 63), (703, [float("nan")] * 64), (704, [float("inf")] * 64), (None, [0.0] * 64)]
    return [*rows, rows[3], rows[4], *[(*r, 0.0) for r in odd]]


@pytest.fixture(scope="module")
def vectors():
    return made_up_vectors()


VECTORS = "vec_id long, embedding array<float>, point double"  # the last name clashes with one used inside


def plain_kmeans(rows, order, clusters, rounds):
    kept = [(i, [int(np.floor(float(x) * 256)) for x in v]) for i, v, _ in rows
            if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    points = np.array([v for _, v in kept])
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, order(r[0]), r[1]))][:clusters]
    nearest = lambda: [min((int(((p - np.array(c)) ** 2).sum()), k) for k, c in enumerate(centroids)) for p in points]
    for _ in range(rounds):
        cluster = np.array([k for _, k in nearest()])
        for k in set(cluster.tolist()):
            own = points[cluster == k]
            centroids[k] = [int(s) // len(own) for s in own.sum(0)]
    return Counter((i, k, d) for (i, _), (d, k) in zip(kept, nearest(), strict=True)), centroids


def test_clusters_equal_plain_k_means(spark, vectors):
    order = lambda i: 0 if i is None else i * 7919 % 1009
    table = spark.createDataFrame(vectors, VECTORS)
    found, centroids = clustering.cluster_vectors(table, F.col("vec_id") * 7919 % 1009, clusters=12, rounds=4)
    expected, points = plain_kmeans(vectors, order, 12, 4)
    assert Counter((r.vec_id, r.cluster, r.distance) for r in found.collect()) == expected
    assert centroids.tolist() == points
    few, _ = clustering.cluster_vectors(table.limit(5), F.col("vec_id"), clusters=12)
    assert few.count() == 5 and few.agg(F.max("distance")).first()[0] == 0
    assert clustering.cluster_vectors(spark.createDataFrame([], VECTORS), F.col("vec_id"))[0].count() == 0


def test_pivot_bounds_never_exceed_distances_and_rule_out_most_centroids():
    rng = np.random.default_rng(1)
    centres = rng.integers(-3000, 3000, (30, 64))
    vectors = centres[rng.integers(0, 30, 500)] + rng.integers(-60, 60, (500, 64))
    pivots = clustering.far_apart(centres)
    bounds = clustering.Centroids(centres, pivots)._lower_bounds(clustering.distances(vectors, pivots))
    exact = clustering.distances(vectors, centres)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(1)[:, None]).mean() > 0.8


SHARDED = "doc_id long, text string, lang string, n_chars double, size int, shard string"


def made_up_shard_rows(seed=2):
    rng = random.Random(seed)
    texts = ["x" * int(rng.paretovariate(1.1) * 50) + str(i) for i in range(3000)]
    rows = [(i, t[:20_000], rng.choice(["en", "en", "fr", None]), float(len(t)), 0, "s") for i, t in enumerate(texts)]
    copies = [(5000 + i, "the same text in a third of all rows " * 9, "en", 333.0, 0, "s") for i in range(1500)]
    odd = [(None, None, None, None, 0, "s"), (7, "", "de", float("nan"), 0, "s"), rows[5], rows[5]]
    return [*rows, *copies, *odd]


def test_shards_are_even_gapless_and_complete(spark):
    rows = made_up_shard_rows()
    docs = spark.createDataFrame(rows, SHARDED)
    dimensions = [F.col("lang"), F.log1p("n_chars")]
    found = sharding.shard_documents(docs, dimensions, 11).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((r[0], len((r[1] or "").encode()) + 16) for r in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(11))
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) < 2 * 20_016
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())

    tree = sharding.fit_shards(docs, dimensions, 11)
    again = {(r.doc_id, r.shard) for r in tree.assign(docs).select("doc.doc_id", "shard").collect()}
    assert again == {(r.doc_id, r.shard) for r in found}


def test_a_shard_holds_documents_alike_in_their_metadata(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same size").alias("text"), (F.col("id") % 4).cast("string").alias("lang"),
                                    F.floor(F.col("id") / 4).alias("n_chars"))
    found = sharding.shard_documents(docs, [F.col("lang"), F.col("n_chars")], 16).join(docs, "doc_id")
    spread = found.groupBy("shard").agg(F.countDistinct("lang").alias("langs"), (F.max("n_chars") - F.min("n_chars")).alias("range")).collect()
    assert len(spread) == 16
    assert sum(r.langs == 1 or r.range < 300 for r in spread) == 16


def test_few_documents_and_none_are_sharded(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1.0, 0, "s"), (2, "bb", "en", 2.0, 0, "s")], SHARDED)
    found = sharding.shard_documents(docs, [F.col("lang"), F.col("n_chars")], 8).collect()
    assert len(found) == 2 and len({r.shard for r in found}) == 2
    assert sharding.shard_documents(docs.limit(0), [F.col("lang")], 8).count() == 0


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words(seed=8):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcé", k=rng.randint(5, 8))) for _ in range(500)]
    words += ["Letter", "LETTER", "leter", "lettre", "letters", "lettters", "über", "überx", "naïves", "naives", "z" * 3000, "z" * 3001]
    texts = [" ".join(rng.choices(words, weights=[1 + 30 * (i % 9 == 0) for i in range(len(words))], k=60)) + ".,7" for _ in range(500)]
    return [*texts, *texts[:3], "", None, "z" * 3000 + " " + "z" * 3001]


@pytest.mark.parametrize("small", [False, True])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, small):
    if small:  # many small buckets, cut into blocks
        monkeypatch.setattr(variants, "BUCKET", 60)
        monkeypatch.setattr(variants, "BLOCK", 25)
        monkeypatch.setattr(variants, "TOGETHER", 7)
    texts = made_up_words()
    lower = lambda w: w.encode().lower().decode()
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    expected, forms = {}, {}
    for w in n:
        others = sorted((-n[v], v) for v in n if near(w, v))
        form = others[0][1] if others and -others[0][0] >= 2 * n[w] else None
        forms[w] = form
        expected[w] = [form, None, n[w], len(others), n.get(form)]
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        expected[w][1] = root
    found = variants.spelling_variants(spark.createDataFrame([(t, "w") for t in texts], "text string, word string"))
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in found.collect()} == expected
    assert any(e[0] != e[1] and e[0] for e in expected.values())
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
