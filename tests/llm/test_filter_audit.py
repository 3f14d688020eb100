"""Filter interactions against plain counting, on texts made up for the test."""

import random
from itertools import permutations

from hurstlab.llm.filter_audit import audit, overlaps, without


def test_merges_equal_sets():
    r = random.Random(2)
    for _ in range(200):
        lists = [sorted(r.sample(range(60), r.choice([0, 1, 5, 40]))) for _ in range(4)]
        found = overlaps(lists)
        for bits in range(1, 16):
            assert found[bits] == sum(all((i in ids) == (bits >> k & 1) for k, ids in enumerate(lists)) for i in range(60))
        assert without(lists[0], lists[1]) == sorted(set(lists[0]) - set(lists[1]))


def fails(text, earlier):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": text in earlier}


def test_every_order_equals_applying_the_filters(spark):
    r = random.Random(1)
    texts = [" ".join(r.choice(["é", "x", "Y", "a|b"] if r.random() < 0.1 else [str(r.randint(0, 300)), "word w"]) for _ in range(r.choice([0, 5, 150, 250, 400])))
             for _ in range(60)]
    texts += [None, "", "A\x0bA\x1fA", "the\n" * 300, "x " * 100_000, *texts[:20]]
    parts = [r.choice(["a", "b", "a", None, ""]) for _ in texts]
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, len(texts), 2)}
    rows = [(i * 7, t, p, "clash", 1) for i, (t, p) in enumerate(zip(texts, parts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string, row int").repartition(5)
    marked = spark.createDataFrame([(i * 7, *v, "m") for i, v in labels.items()], "doc_id long, quality int, toxic int, part string")
    seen, failing = set(), []
    for t in texts:
        failing.append(fails(t or "", seen))
        seen.add(t or "")
    expected = {}
    for part in {p or "" for p in parts}:
        own = [i for i, p in enumerate(parts) if (p or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out = [i for i in left if failing[i][f]]
                left = [i for i in left if not failing[i][f]]
                removed_by[f] += len(out)
                expected[part, "".join(order), step] = (
                    len(left), len(out), sum(failing[i][f] for i in own) - len(out), sum(failing[i][f] and sum(failing[i].values()) == 1 for i in own),
                    *(sum(labels.get(i, (0, 0))[k] == 1 for i in out) for k in (0, 1)))
        for (p, order, step), v in expected.items():
            if p == part:
                expected[p, order, step] = (*v, removed_by[order[step - 1]])
    got = {(x.part, x.filter_order, x.step): tuple(x)[3:] for x in audit(docs, marked).collect()}
    assert got == expected
    assert audit(docs.where("doc_id < 0"), marked).count() == 0


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "t", "s"), (1, "t", "s"), (1, "t", "s"), (None, "u", "s"), (None, "u", "s")], "doc_id long, text string, source string")
    row = audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed) == (2, 3)
