"""Searches and classifiers on small tables made up for the tests, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hurstlab.llm import contamination, language, near_duplicates, nearest, quality, toxicity, url_rules
from hurstlab.llm.stored import stored

EN = "the house was near a river and they went there with some bread".split()
DE = "das haus steht nicht weit vom fluss und sie gingen mit brot dorthin".split()


def made(seed, words=EN, n=120):
    r = random.Random(seed)
    return [r.choice(words) + r.choice(["", "ly", "ing", str(r.randint(0, 99))]) for _ in range(n)]


def docs(spark, rows):
    table = [(i, t, "x", i * 2, "s", [1]) for i, t in rows]
    return spark.createDataFrame(table, "doc_id long, text string, key string, id long, source string, sketch array<int>").repartition(3)


@pytest.fixture(scope="module")
def odd_rows():
    return [(900, None), (901, ""), (902, " .,! "), (903, "one two"), (904, "one two"), (905, "a " * 30_000)]


def test_near_duplicates(spark, odd_rows):
    one, two = made(1), made(2, n=400)
    edited = [*two[:200], "changed", *two[201:]]
    moved = two[200:] + two[:200]
    rows = [(1, " ".join(one)), (2, " ".join(one).upper() + "."), (3, " ".join(two)), (4, " ".join(edited)), (5, " ".join(moved)),
            (6, " ".join(one[:60] + made(7)))]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs(spark, rows + odd_rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 900: 900, 901: 901, 902: 902, 903: 903, 904: 903, 905: 905}
    assert near_duplicates.near_duplicates(docs(spark, rows).where("doc_id < 0")).count() == 0


def test_near_copies_among_texts_that_share_a_passage(spark):
    passage, r = made(1, n=255), random.Random(4)
    texts = [passage + made(1000 + i, n=45) for i in range(900)]
    for i in range(150):
        copy = list(texts[i])
        for at in r.sample(range(5, 295, 10), 6):
            copy[at] = f"changed{i}"
        texts.append(copy)
    got = near_duplicates.near_duplicates(docs(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert {x.doc_id: x.class_id for x in got} == {i: i if i < 900 else i - 900 for i in range(1050)}


def test_alignment_equals_plain_dynamic_programming():
    r = np.random.default_rng(3)
    for _ in range(30):
        a = r.permutation(1000)[:80].astype(np.uint32)
        b = np.delete(a, r.integers(0, 80, r.integers(0, 9)))
        best = np.zeros((len(b) + 1, len(a) + 1), int)
        for i, x in enumerate(b):
            for j, y in enumerate(a):
                best[i + 1, j + 1] = max(best[i, j] + (x == y), best[i, j + 1], best[i + 1, j])
        assert near_duplicates.kept_words([(b, a)], 0.8)[0] == best[-1, -1]


def test_alignment_decides_like_plain_dynamic_programming():
    r = np.random.default_rng(9)
    pairs = []
    for n in [*range(1, 60), *[200] * 60]:
        a = r.integers(0, 40, n).astype(np.uint32)
        b = np.delete(a, r.integers(0, n, r.integers(0, max(n // 4, 1) + 1)))
        b = np.insert(b, r.integers(0, len(b) + 1, r.integers(0, n // 8 + 1)), 99).astype(np.uint32)
        pairs.append((a, b) if n % 2 else (b, a))
    expected = []
    for a, b in pairs:
        best = np.zeros(len(b) + 1, int)
        for x in a:
            diagonal = best[:-1] + (b == x)
            best[1:] = np.maximum.accumulate(np.maximum(diagonal, best[1:]))
        expected.append(best[-1] >= 0.85 / 1.85 * (len(a) + len(b)) - 1e-9)
    assert near_duplicates.aligned(pairs, 0.85).tolist() == expected and 20 < sum(expected) < 110


def test_items_inside_long_documents(spark, odd_rows):
    items = [(i, " ".join(made(100 + i, n=12 + 9 * i))) for i in range(8)]
    rows = [(i, " ".join(made(200 + i, n=3000) + t.split() + made(300 + i, n=i * 40))) for i, t in items]
    rows += [(50, " ".join(made(50, n=2000))), (51, items[5][1][: len(items[5][1]) // 2])]
    table = spark.createDataFrame([(i, t) for i, t in items + odd_rows[:3]], "item_id long, text string")
    got = contamination.contained_items(docs(spark, rows + odd_rows), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(8)} and all(r.containment == 1 for r in got)
    assert contamination.contained_items(docs(spark, rows), table.where("item_id < 0")).count() == 0


def test_items_that_stand_in_parts(spark):
    item, around = made(1, n=59), made(2, n=900)
    rows = [(1, " ".join(around[:300] + item[:30] + around[300:340] + item[30:] + around[340:])),
            (2, " ".join(item[:30] + around + item[30:])), (3, " ".join(around + item[:40]))]
    got = contamination.contained_items(docs(spark, rows), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, round(r.containment * 55)) for r in got.collect()} == {(1, 7, 51), (2, 7, 51)}


def test_one_short_text_alone_is_searched(spark):
    """A slice of documents may end with any single text."""
    r = random.Random(6)
    words = [str(r.random())[2:] for _ in range(2000)]
    items = [(n, words[:n]) for n in (9, 14, 40, 300, 700)] + [(None, words[900:960])]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    rows = [(n, " ".join(words[:n])) for n in range(1, 801)] + [(0, " ".join(words[880:1000]))]
    lone = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        got = contamination.contained_items(lone, table).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    runs = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)}
    expected = {(d, i) for d, t in rows for i, w in items if len(runs(w) & runs(t.split())) >= 0.8 * len(runs(w))}
    assert {(x.doc_id, x.item_id) for x in got} == expected and (0, None) in expected


def test_language_learned_from_short_texts(spark):
    model = language.train([" ".join(made(i, w, 6)) for i in range(60) for w in (EN, DE)], ["en", "de"] * 60)
    rows = [(i, " ".join(made(500 + i, (EN, DE)[i % 2], 12))) for i in range(40)]
    got = {r.doc_id: r.lang_pred for r in language.label_texts(docs(spark, rows), model).collect()}
    assert sum(got[i] == ("en", "de")[i % 2] for i in got) >= 38
    assert language.label_texts(docs(spark, rows).where("doc_id < 0"), model).count() == 0


def test_lightly_edited_copies(spark):
    """Five scattered words of 200 are changed: each stands in five shingles, but is one word."""
    rows = []
    for i in range(30):
        text = made(700 + i, n=200)
        edited = list(text)
        for at in range(20, 200, 36):
            edited[at] = f"changed{i}"
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(edited))]
    got = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(60)}


def test_language_of_mixed_text(spark, odd_rows):
    model = language.train([" ".join(made(i, w)) for i in range(20) for w in (EN, DE)], ["en", "de"] * 20)
    rows = [(1, " ".join(made(91, EN))), (2, " ".join(made(92, DE))), (3, " ".join(made(93, EN, 50) + made(94, DE, 90))), (4, "123 45")]
    got = {r.doc_id: r for r in language.label_texts(docs(spark, rows + odd_rows), model, with_spans=True).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 900, 901, 902)] == ["en", "de", "de", "und", "und", "und", "und"]
    assert [s.lang for s in got[3].spans] == ["en", "de"] and abs(got[3].spans[1].word - 50) <= 2


def test_classifiers_learn_small_tables(spark, odd_rows):
    good, bad = ([" ".join(w + end for w in made(i + k)) for i in range(40)] for k, end in ((0, ""), (500, " !!")))
    model = quality.train(good[:30] + bad[:30], [1] * 30 + [0] * 30, {1: 30, 0: 30})
    rows = [(i, t) for i, t in enumerate(good[30:] + bad[30:])]
    got = {r.doc_id: r.score for r in quality.score_texts(docs(spark, rows + odd_rows), model).collect()}
    assert all((got[i] > 0.5) == (i < 10) for i in range(20)) and all(0 <= got[i] <= 1 for i, _ in odd_rows)
    rude = [t.replace(" ", " idiot ", 1) for t in good]
    chain = toxicity.train(good[:30] + rude[:30], {"poor": np.tile([0, 1, -1], 20), "toxic": np.repeat([0, 1], 30)})
    rows = [(i, t) for i, t in enumerate(good[30:] + rude[30:])]
    got = {r.doc_id: r.toxic for r in toxicity.score_texts(docs(spark, rows + odd_rows), chain).collect()}
    assert all(got[i] == (i >= 10) for i in range(20)) and len(got) == 26
    untaught = toxicity.train([], {c: np.zeros(0, int) for c in ("poor", "toxic")})
    assert [r.toxic_score for r in toxicity.score_texts(docs(spark, rows[:3]), untaught).collect()] == pytest.approx([0, 0, 0])
    assert toxicity.score_texts(docs(spark, rows).where("doc_id < 0"), chain).count() == 0
    assert quality.score_texts(docs(spark, rows).where("doc_id < 0"), model).count() == 0


def test_nearest_equal_brute_force(spark):
    r = np.random.default_rng(1)
    values = r.normal(size=(300, 12)) * r.uniform(0.5, 2, (300, 1))
    values[100:160] = values[7]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(values)]
    rows += [(None, [1.0] * 12, "x"), (900, None, "x"), (920, [0.0] * 12, "x"), (940, [float("nan")] * 12, "x"), (960, [None] * 12, "x"), (980, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string").repartition(3)
    got = nearest.search(table, F.col("vec_id") % 20 == 0).collect()
    found = {q: [(x.vec_id, x.score) for x in sorted(got, key=lambda x: x.rank) if x.query_id == q] for q in range(0, 300, 20)}
    hits = 0
    for q, near in found.items():
        score = (values * values[q]).sum(1)
        true = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:20]
        hits += len(set(true) & {i for i, _ in near})
        assert len(near) == 20 and all(abs(s - score[i]) < 1e-12 for i, s in near)
    assert hits >= 0.9 * 300 and {x.query_id for x in got} == set(found)
    assert nearest.search(table.where("vec_id > 890 and vec_id < 970"), F.lit(True)).count() == 0


def test_stages_keep_rows_with_repeated_and_null_ids(spark, tmp_path):
    """The texts and labels are made up for the test."""
    texts = [" ".join(made(i)) for i in range(12)]
    rows = [(i, texts[i], "en") for i in range(8)] + [(3, texts[3], "en")] * 2 + [(None, t, "en") for t in texts[8:]] + [(None, texts[8], "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[9])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = sorted(t for _, t, _ in rows)
    got = near_duplicates.near_duplicates(table).collect()
    assert sorted((r.doc_id, r.class_id) for r in got if r.doc_id is not None) == sorted((i, i) for i, _, _ in rows if i is not None)
    assert len(got) == len(rows)
    for stage, kept in ((corpus_pipeline.known_language, given), (corpus_pipeline.good_quality, given), (corpus_pipeline.one_of_each, sorted(texts)),
                        (corpus_pipeline.without_benchmarks, sorted(t for t in texts if t != texts[9]))):
        table = stored(stage(spark, table, str(tmp_path)))
        assert sorted(r.text for r in table.collect()) == kept and table.columns == ["doc_id", "text", "lang"]


def test_url_verdicts(spark):
    given = {"http://a.Example.NET/en/x?y": "example.net/en/", "https://b.net/": "net/", "x.net/": None, None: None, "http://net": None,
             "http://example.com/de/1": "example.com/de/", "http://w.org/fr/": "org/fr/", "http://bad.io/ads/1": None, "http://ok.io/z": None}
    urls = spark.createDataFrame([(i, u, "h") for i, u in enumerate(given)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([(f"http://s{i % 7}.io/{'ads' if i % 2 else 'news'}/{i}", bool(i % 2)) for i in range(80)], "url string, bad boolean")
    got = {r.page_id: r for r in url_rules.judge(urls, labelled).collect()}
    assert [got[i].rule for i in range(9)] == list(given.values())
    assert [got[i].verdict for i in range(9)] == ["allow", "block", "allow", "allow", "allow", "block", "allow", "block", "allow"]
    assert (got[0].host, got[0].path, got[2].host, got[4].path) == ("a.example.net", "/en/x", "", "")
    assert url_rules.judge(urls.where("page_id < 0"), labelled.where("bad is null")).count() == 0
    again = spark.createDataFrame([(1, "http://bad.io/ads/1"), (1, "http://ok.io/z"), (None, "http://bad.io/ads/2"), (None, "http://ok.io/y")], "page_id long, url string")
    assert sorted((r.host, r.verdict) for r in url_rules.judge(again, labelled).collect()) == [("bad.io", "block")] * 2 + [("ok.io", "allow")] * 2


def test_tokens_that_stand_together_are_mined_once(spark):
    together = "/".join(f"t{i}" for i in range(40))
    labelled = spark.createDataFrame([(f"http://s{i % 7}.io/{together if i % 2 else 'news'}/{i}", bool(i % 2)) for i in range(80)], "url string, bad boolean")
    assert url_rules.mine_rules(labelled).count() < 50
    urls = spark.createDataFrame([(1, f"http://x.io/{together}"), (2, "http://x.io/news")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge(urls, labelled).collect()} == {1: "block", 2: "allow"}
