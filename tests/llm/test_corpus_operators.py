"""Corpus operators against plain versions, on small texts made up for these tests.

The texts hold nulls, blanks, repeated rows and ids, a shared passage and a very long document.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import (
    decontaminate, licenses, line_dedup, main_text, neighbours, ngram_join, packing, suffix_dedup, toxicity, warc_audit,
)

SCHEMA = "doc_id long, text string, key string, pos int"  # the last two clash with names used inside
LOWEST = -(2**63)


def made_up_texts(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    shared = sentence(14)
    base = sentence(60).split()
    near = lambda k: " ".join(w if i not in k else "changed" for i, w in enumerate(base))
    texts = [f"{sentence(20)}\n  {shared.upper()}\t\n{sentence(9)}" for _ in range(6)]
    texts += [" ".join(base), near({30}), near({5, 50}), near({0, 1, 2, 20, 40}), "", None, "one two", "One  TWO", "\n\n", "é" * 60]
    texts += [sentence(9000), " ".join(base[:55]), "Released under the MIT License.", "under the mit\tLICENSE apache license, version 2.0"]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, texts[1]), (3, "the same id with another text"), (99, texts[8])]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1) for i, t in rows], SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def low(i):
    return LOWEST if i is None else i


def test_repeated_lines_stay_in_the_largest_id_only(rows, docs, no_docs):
    norm = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    held = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            held[norm(line)].add(low(i))
    drop = lambda i, line: len(norm(line)) >= 40 and len(held[norm(line)]) >= 5 and max(held[norm(line)]) != low(i)
    expected = Counter((i, "\n".join(x for x in (t or "").split("\n") if not drop(i, x))) for i, t in rows)
    found = line_dedup.drop_repeated_lines(docs).select("doc.doc_id", "kept", "n_dropped").collect()
    assert Counter((r.doc_id, r.kept) for r in found) == expected
    assert sum(r.n_dropped for r in found) >= 5
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_repeated_substrings_stay_in_the_smallest_id_only(rows, docs, no_docs):
    data = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in data:
        for p in range(len(b) - 49):
            first[b[p:p + 50]] = min(first.get(b[p:p + 50], 2**63), low(i))
    expected = Counter()
    for i, b in data:
        gone = {q for p in range(len(b) - 49) if first[b[p:p + 50]] < low(i) for q in range(p, p + 50)}
        expected[i, bytes(c for q, c in enumerate(b) if q not in gone), len(gone)] += 1
    found = suffix_dedup.drop_repeated_substrings(docs).select("doc.doc_id", "kept", "n_removed").collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed) for r in found) == expected
    assert suffix_dedup.drop_repeated_substrings(no_docs).count() == 0


def test_ruled_lines_of_any_length_count_as_copies(spark):
    texts = ["=" * 300, "a" + "=" * 120 + "b", "-=" * 90, "=" * 49, "c" + "-=" * 40]
    found = suffix_dedup.drop_repeated_substrings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {r.doc_id: bytes(r.kept).decode() for r in found.select("doc.doc_id", "kept").collect()}
    assert kept == {0: texts[0], 1: "ab", 2: texts[2], 3: texts[3], 4: "c"}


def test_crowded_names_give_the_same_result(docs, monkeypatch):
    result = lambda: sorted(map(repr, suffix_dedup.drop_repeated_substrings(docs).drop("doc").collect()))
    usual = result()
    monkeypatch.setattr(suffix_dedup, "CHUNK", 0)  # read where the plan is made: every name counts as crowded
    assert result() == usual


def test_swapped_table_cells_are_no_copy(spark):
    rng = random.Random(4)
    cell = lambda: "".join(rng.choices("abcdefgh", k=17))
    pairs = [(cell(), cell()) for _ in range(300)]
    line = "=" * 16
    texts = [f"{line}{a}{line}{b}{line}" for pair in pairs for a, b in (pair, pair[::-1])]
    found = suffix_dedup.drop_repeated_substrings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    windows = [{t[p:p + 50] for p in range(len(t) - 49)} for t in texts]
    earlier, repeated = set(), 0
    for own in windows:
        repeated += bool(own & earlier)
        earlier |= own
    assert found.filter("n_removed > 0").count() == repeated == 0


def test_a_passage_in_many_documents_is_never_gathered_in_python(spark, monkeypatch):
    passage = "made up for this test: a passage that stands in every third document of the table"
    texts = [f"{i} {passage if i % 3 == 0 else i * 7} {i}" for i in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    given, plain = [], type(table).mapInArrow
    monkeypatch.setattr(type(table), "mapInArrow", lambda self, *a, **k: given.append(self.columns) or plain(self, *a, **k))
    removed = {r.doc_id: r.n_removed for r in suffix_dedup.drop_repeated_substrings(table).select("doc.doc_id", "n_removed").collect()}
    assert all((removed[i] >= len(passage)) == (i % 3 == 0 and i > 0) for i in range(300))
    assert given and not any("name" in columns for columns in given)


def components(rows):
    """(id, number of shingles, smallest id of the group) per row, from comparing all pairs."""
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [(low(i), shingles(t)) for i, t in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if group[a] != group[b] and x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(sets[k][0] for k in range(len(sets)) if group[k] == g) for g in group}
    return Counter((i, len(s), smallest[g]) for (i, s), g in zip(sets, group, strict=True))


def found_components(docs):
    return Counter((low(r.doc_id), r.n_shingles, low(r.component_id)) for r in ngram_join.group_similar(docs).collect())


def test_similar_documents_share_a_component(rows, docs, no_docs):
    assert found_components(docs) == components(rows)
    assert ngram_join.group_similar(no_docs).count() == 0


def test_no_link_is_lost_in_a_crowd_of_near_copies(spark):
    rng = random.Random(11)
    base = [f"w{rng.randrange(300)}" for _ in range(140)]
    rows = []
    for i in range(400):
        words = list(base)
        for at in rng.sample(range(140), rng.randrange(2, 9)):
            words[at] = rng.choice(["red", "green", "blue"])
        cut = rng.choice([0, 0, 0, 12, 25])
        rows.append((i, " ".join(words[cut:])))
    expected = components(rows)
    sizes = Counter(group for _, _, group in expected)
    assert max(sizes.values()) > 100
    assert len(sizes) > 20
    assert found_components(spark.createDataFrame([(i, t, "k", 1) for i, t in rows], SCHEMA)) == expected


def test_sets_alike_only_to_their_leader_are_not_compared_with_each_other(spark):
    rng = random.Random(5)
    hashes = lambda n: [rng.randrange(-2**63, 2**63) for _ in range(n)]
    leader, others = hashes(120), hashes(60)
    sets = {0: set(leader), **{i: {*rng.sample(leader, 100), *rng.sample(others, 20)} for i in range(1, 60)}}
    sets[60] = {*sorted(sets[1])[5:], *hashes(5)}
    alike = {(x, y) for x in sets for y in sets if 0 < x < y and 100 * len(sets[x] & sets[y]) >= 75 * len(sets[x] | sets[y])}
    assert alike == {(1, 60)}
    fragments = spark.createDataFrame([(i, 0, sorted(s)) for i, s in sets.items()], "node long, fragment int, shingles array<long>")
    compared = spark.createDataFrame([(0, i, len(sets[0] & s), 120, 120) for i, s in sets.items() if i],
                                     "x long, y long, common long, n_x long, n_y long")
    roots = spark.createDataFrame([], "node long, root long")
    found = {tuple(r) for r in ngram_join._remaining_pairs(compared, roots, fragments, 75).collect()}
    assert alike <= found and len(found) < 10


def test_shingle_lists_stay_in_place_when_few_pairs_are_compared(spark, capsys):
    fragments = spark.createDataFrame([(1, 0, [1, 2, 3]), (1, 1, [7]), (2, 0, [2, 3]), (2, 1, [7, 8]), (3, 0, [9])],
                                      "node long, fragment int, shingles array<long>")
    sizes = spark.createDataFrame([(1, 4), (2, 4), (3, 1)], "node long, n long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ngram_join._overlaps(spark.createDataFrame([(1, 2), (1, 3)], "x long, y long"), fragments, sizes)
        assert {(r.x, r.y, r.common) for r in found.collect()} == {(1, 2, 3), (1, 3, 0)}
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [y#" in capsys.readouterr().out


def test_items_are_found_inside_documents(spark, rows, docs, no_docs):
    long_text = rows[16][1].split()
    items = [(1, " ".join(long_text[100:130])), (2, " ".join(long_text[200:226] + ["other"] * 4)), (3, "w1 nowhere w2 w3 w4 w5 w6"),
             (4, "One, two!"), (5, None), (6, "...")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, table).collect()}
    assert found == {(16, 1), (16, 2), (12, 4), (13, 4)}
    assert decontaminate.drop_leaking(docs, table).columns == docs.columns
    assert decontaminate.drop_leaking(docs, table).count() == len(rows) - 3
    assert decontaminate.find_leaks(no_docs, table).count() == 0


def test_licence_notices_are_placed(docs, no_docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).select("doc.doc_id", "notices", "labels", "score", "n_words").collect()}
    assert [tuple(n) for n in found[18].notices] == [("mit", 1)]
    assert sorted(tuple(n) for n in found[19].notices) == [("apache-2", 4), ("mit", 0)]
    assert found[11].n_words == 0 and found[11].labels == [] and found[11].score == 0
    assert licenses.scan_licenses(no_docs).count() == 0


def test_pieces_rebuild_their_documents_and_sequences_have_no_gaps(rows, docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(packing.token_pieces(docs, packing.default_ranks(), keep_ids=True)).collect()
    ids = lambda p: np.frombuffer(p.ids, "<u4").tolist()
    whole = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows]
    assert sum(len(w) for w in whole) == sum(p.length for p in pieces)
    longest = sorted((p for p in pieces if p.doc_id == 16), key=lambda p: p.piece)
    assert sum(map(ids, longest), []) == whole[16] and {p.length for p in longest[1:]} == {1024}
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        ends = [0, *(o + n for o, n in sorted(placed))]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack(packing.token_pieces(no_docs, packing.default_ranks())).count() == 0


def test_long_runs_of_blanks_are_encoded(spark):
    text = "a" + " " * 2_000_000 + "b <|endoftext|>" + "\n" * 1_500_000
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), packing.default_ranks(), keep_ids=True)
    ids = np.frombuffer(b"".join(r.ids for r in found.orderBy("piece").collect()), "<u4")
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END]


def test_added_tokens_are_found_in_plain_text(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "one  <|endoftext|><|endoftext|>\n two", "<|endoftext|>", "<|endoftext |>"]  # made up for this test
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(table, packing.default_ranks(), keep_ids=True).collect()
    found = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pieces}
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert found[0] == [64, 220, 50256, 275, 2]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_the_automaton_accepts_words_one_edit_away():
    terms, rng = ["abcde", "bcdea", "eeabcd"], random.Random(5)
    automaton = toxicity.TermAutomaton(terms, ["dab"])
    words = ["".join(rng.choices("abcdex", k=rng.randint(3, 7))) for _ in range(3000)]
    words += [t[:i] + c + t[j:] for t in terms for i in range(len(t) + 1) for j in (i, i + 1) for c in ("", "x", "a")]
    text = " ".join(words)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    found = automaton.match(codes, ends - [len(w) for w in words], ends)
    for word, kind in zip(words, found.tolist(), strict=True):
        nearest = min(edits(word, t) for t in terms)
        expected = toxicity.STEM if word.startswith("dab") else [toxicity.EXACT, toxicity.MISSPELLED][nearest] if nearest < 2 else 0
        assert kind == expected, word


def test_toxicity_separates_held_out_texts(spark, no_docs):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    made = lambda toxic: " ".join([*rng.choices(words, k=30), *(["blorgish", "snarkel"] if toxic else [])])
    table = spark.createDataFrame([(made(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "text string, label int")
    model = toxicity.fit_toxicity(table)
    scored = model.score(spark.createDataFrame([(made(True), 1), (made(False), 0), (None, 0), ("a blorgosh snarkel", 1)], "text string, y int"))
    assert all((r.score >= 0.5) == (r.y == 1) for r in scored.select("doc.y", "score").collect())
    assert model.score(no_docs).count() == 0


def test_only_terms_between_two_marks_count_as_quoted():
    automaton = toxicity.TermAutomaton(["blorgish"], [])
    # made up for this test
    quoted = ['he said "you blorgish" twice', "« blorgish »", "„so blorgish“, er", '("blorgish.")', 'a 6" pipe, "blorgish" he said']
    plain = ['a 6" pipe, blorgish', '"a" blorgish "b"', "« a » blorgish « b »", 'an "open one blorgish', '"' + "word " * 200 + 'blorgish"']
    features, _ = toxicity._features([*quoted, *plain], automaton)
    assert (features[:, toxicity.FEATURES.index("quoted")] > 0).tolist() == [True] * 5 + [False] * 5


def test_only_copies_of_a_text_count_once(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    # made up for this test: every text holds the one word whose hash is the smallest of many
    common = spark.range(100_000).select(F.concat(F.lit("x"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("w"))
    common = common.orderBy(F.xxhash64("w")).first()["w"]
    made = lambda i: " ".join([common, *rng.choices(words, k=30), *(["blorgish"] if i % 4 == 0 else [])])
    copies = [(" ".join([*words[:30], "snarkel"]), 1)] * 20
    table = spark.createDataFrame([*((made(i), int(i % 4 == 0)) for i in range(200)), *copies], "text string, label int")
    terms, stems = toxicity.learn_terms(table)
    assert "blorgish" in terms and "snarkel" not in terms


def test_main_text_leaves_the_template_out(spark):
    page = lambda i: (i, f"http://a.example/{i}", f"""<html><head><title>t{i}</title><script>if (a<b) "<p>"</script></head><body>
        <nav><li>Menu</nav><div class="cookie-notice">Accept</div><div><p>Always here</p></div>
        <h1>Title {i}</h1><p>First &amp; best<br>line {i}<p>Second   line {i * 7}</p><ul class=comments><li>Nice!</ul></body></html>""")
    table = spark.createDataFrame([*map(page, range(30)), (98, None, None), (99, "no url", "<p>x")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(table).select("page.page_id", "text").collect()}
    assert found[4] == "Title 4\nFirst & best line 4\nSecond line 28"
    assert found[98] == "" and found[99] == "x"


@pytest.mark.parametrize("page", [  # made up for this test
    '<form id="page"><div class="nav">Menu</div><article><p>The story</p><form>Search</form></article></form>',
    '<form id="page"><div class="nav">Menu</div><p>The story</p><footer>Imprint</footer></form>',
    '<div class="layout no-sidebar"><p>The story</p></div><div class="sidebar left">Links</div><form>Search</form>',
    '<article><p class="social-science">The story</p><p class="social-links">Follow us</p></article>',
    "<p title=it's>The story</p><div class=\"nav\" title='a > b'>Menu</div>",
])
def test_what_wraps_or_names_a_story_does_not_drop_it(page):
    assert [b.text for b in main_text.page_blocks(f"<html><body>{page}</body></html>")] == ["The story"]


def test_a_text_on_every_page_is_template_whatever_stands_beside_it(spark):
    page = lambda host, i: (f"http://{host}.example/{i}", f"""<body><article id="post-{i}"><h1>Title {i}</h1><p>Read our other stories.</p>
        <p>Story {i} of {host}</p><p>* * *</p><p>{"Seen twice" if i % 2 else "Seen"}</p><p>* * *</p></article></body>""")
    rows = [page(host, i) for host, n in (("large", 30), ("small", 4), ("pair", 2)) for i in range(n)]
    copies = [(f"http://copies.example/{i}", f"<body><!-- {i} --><p>One story</p></body>") for i in range(12)]
    table = spark.createDataFrame([*rows, *copies], "url string, html string")
    found = {r.url: r.text for r in main_text.extract_main_text(table).select("page.url", "text").collect()}
    assert found["http://large.example/3"] == "Title 3\nStory 3 of large\nSeen twice"
    assert found["http://small.example/2"] == "Title 2\nStory 2 of small\nSeen"
    assert "Read our other stories." in found["http://pair.example/1"]
    assert found["http://copies.example/5"] == "One story"


def test_neighbours_are_exact_on_small_tables(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 6)).round(2)
    data[50:90] = data[0]
    odd = [(1000, None), (1001, [0.0] * 6), (1002, [float("nan")] * 6), (1003, [1.0]), (None, data[0].tolist())]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(data)), *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    for q in range(0, 300, 50):
        scores = (unit @ unit[q]).round(12)
        assert found[q] == [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_the_audit_finds_every_damaged_record(spark):
    schema = "archive string, offset long, content string"
    rows = [(f"a{i % 3}", 70_000 * i, f"record {i}") for i in range(200)] + [(None, 5, None), ("a0", 0, "record 0")]
    damaged = [r for i, r in enumerate(rows) if i != 7]
    damaged[20] = (*damaged[20][:2], "other")
    damaged.append(("new", 1, "extra"))
    left, right = spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)
    found = {(r.archive, r.offset, r.problem) for r in warc_audit.audit_replicas(left, right).collect()}
    assert found == {("a1", 490_000, "missing"), (*damaged[20][:2], "changed"), ("new", 1, "extra")}
    assert warc_audit.audit_replicas(left, left).count() == 0
    assert warc_audit.audit_replicas(left.limit(0), left.limit(0)).count() == 0
