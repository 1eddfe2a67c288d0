"""Filter interactions against a count of every order. All texts are made up for the tests."""

import random
from itertools import permutations

from spendframe.llm import filter_audit

FAILS = {
    "A": lambda t, w: len(w) < 200,
    "B": lambda t, w: 100 * len(set(w)) < 50 * len(w),
    "C": lambda t, w: 100 * sum("A" <= c <= "Z" for c in t) > 2 * len(t),
    "D": lambda t, w: any(c in "#$%&*|" for c in t),
}


def tables(spark, docs, labels):
    documents = spark.createDataFrame([(i, t, s, "x", 3) for i, t, s in docs], "doc_id bigint, text string, source string, part string, kept int")
    return documents, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_every_order_matches_a_plain_count(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 5)))
    docs = []
    for i in range(300):
        words = [word() for _ in range(rng.choice([0, 3, 150, 220, 400]))]
        if rng.random() < 0.3:
            words = words[:40] * 6
        text = "\n ".join(words) + " A&B" * rng.choice([0, 0, 0, 9])
        docs.append((7 * i, rng.choice([None, docs[-1][1] if docs else "", text, text, text]), rng.choice([None, "", "web", "web", "b"])))
    labels = [(d, rng.choice([0, 1, None]), rng.choice([0, 1])) for d, _, _ in docs[::2]]
    marks = {d: (q == 1, t == 1) for d, q, t in labels}
    seen, parts = set(), {}
    for d, text, source in docs:
        text = text or ""
        words = text.split()
        fails = {f for f, test in FAILS.items() if test(text, words)} | ({"E"} if text in seen else set())
        seen.add(text)
        parts.setdefault(source or "", []).append((fails, *marks.get(d, (False, False))))
    want, shapley = {}, {}
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order):
                out = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                failing = [r for r in rows if f in r[0]]
                want[part, "".join(order), step + 1] = [
                    len(left), len(out), len(failing) - len(out), sum(r[0] == {f} for r in failing),
                    sum(r[1] for r in out), sum(r[2] for r in out), f]
                shapley[part, f] = shapley.get((part, f), 0) + len(out)
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.filter, r.shapley]
           for r in filter_audit.filter_interactions(*tables(spark, docs, labels)).collect()}
    assert got == {k: [*v, shapley[k[0], v[-1]]] for k, v in want.items()}


def test_odd_rows(spark):
    audit = filter_audit.filter_interactions
    assert audit(*tables(spark, [], [])).count() == 0
    docs = [(None, "a", "s"), (1, "long " * 300_000, "s"), (1, "long " * 300_000, "s"), (2, None, "s")]
    rows = audit(*tables(spark, docs, [])).where("filter_order = 'BADCE'").orderBy("step").collect()
    assert [(r.kept, r.removed) for r in rows] == [(1, 1), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_sorted_lists():
    rng = random.Random(1)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.randint(0, 30))) for _ in range(rng.randint(0, 5))]
        merged = filter_audit.union(lists)
        assert merged == sorted(set().union(*lists))
        ids = sorted(rng.sample(range(60), 20))
        assert filter_audit.difference(ids, merged) == sorted(set(ids) - set(merged))
