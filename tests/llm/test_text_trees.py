"""Trees of texts made up for the test."""

import random

from hurstlab.llm.text_trees import PASSAGE, differences, fingerprint, fingerprints, likeness


def lines(seed, n=60):
    r = random.Random(seed)
    return ["".join(r.choice("abcdé ") for _ in range(r.randint(0, 70))) + "\n" for _ in range(n)]


def test_passages_hold_the_whole_text(odd_texts):
    for text in odd_texts:
        assert "".join(PASSAGE.findall(text or "")) == (text or "")


def test_roots_tell_equal_texts(odd_texts):
    texts = {t or "" for t in odd_texts}
    assert len({fingerprint(t).partition(":")[0] for t in texts}) == len(texts)


def test_differing_branches_locate_edits():
    text = lines(1)
    passages = PASSAGE.findall("".join(text))
    changed = [*passages[:20], "another line\n", *passages[21:40], *passages[41:]]
    one, other = fingerprint("".join(text)), fingerprint("".join(changed))
    assert differences(one, other) == ([20, 40], [20])
    n = len([p for p in passages if p])
    assert likeness(one, other) == likeness(other, one) == 1 - 3 / (2 * n - 1)
    assert likeness(one, one) == 1 and likeness(one, fingerprint("".join(lines(2)))) < 0.1 and likeness(one, fingerprint("")) == 0


def test_table_of_versions(spark):
    text = "".join(lines(3))
    rows = [(1, text, text, 4), (1, text, "new\n" + text, 4), (None, None, "", 4), (2, "", "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, later string, fingerprint int")
    got = sorted((r.doc_id or 0, round(r.near_later, 2), len(r.later_changed)) for r in fingerprints(docs, versions=["later"]).collect())
    assert [g[0] for g in got] == [0, 1, 1, 2] and got[0][1] == got[2][1] == 1 and 0.9 < got[1][1] < 1 and got[3][1] == 0
    assert fingerprints(docs.where("doc_id > 9")).columns == ["doc_id", "fingerprint"] and fingerprints(docs.where("doc_id > 9")).count() == 0
