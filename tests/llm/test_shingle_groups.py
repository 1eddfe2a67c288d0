"""Shingle similarity join against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from spendframe.llm import shingle_groups


def brute_force(rows):
    """Set sizes and components of (doc_id, text)."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 90 * len(a | b):
                lo, hi = sorted((top(i), top(j)))
                root[hi] = lo
    return {i: (len(s), top(i)) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k : k + rng.randint(0, 1)] = [rng.choice("uvwxyz") * rng.randint(1, 9)]
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [None, "", " \n", "One", "one", "one two", "ONE two", "one two three", "One\x0btwo three"]
    for size in (4, 9, 12, 21, 35, 60, 120, 300, 900):
        for _ in range(4):
            base = [rng.choice(["ab", "cd", "Éf", "g", "h", "ij", "k", "lm"]) + str(rng.randint(0, 40)) for _ in range(size)]
            texts += [" ".join(edited(rng, base, rng.randint(0, 1 + size // 25))) for _ in range(8)]
    rng.shuffle(texts)
    return [(5 * i + 2, t) for i, t in enumerate(texts)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id bigint, text string, part int, key string")


@pytest.mark.parametrize("largest", [1024, 3])
def test_matches_all_pairs(spark, rows, monkeypatch, largest):
    monkeypatch.setattr(shingle_groups, "GROUP_DOCUMENTS", largest)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups.linked_documents(table(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_linked_sets_share_a_bucket():
    rng, sizes = np.random.default_rng(2), shingle_groups.Sizes()
    for _ in range(4000):
        n = int(rng.integers(1, 400))
        union = rng.integers(1, 1 << 62, n).astype(np.uint64)
        apart = rng.permutation(n)[: n // 10]
        side = rng.random(len(apart)) < rng.choice([0, 0.5, 1])
        a, b = np.sort(np.delete(union, apart[side])), np.sort(np.delete(union, apart[~side]))
        assert not set(shingle_groups.bucket_keys(a, sizes)).isdisjoint(shingle_groups.bucket_keys(b, sizes))


def test_odd_rows(spark):
    join = shingle_groups.linked_documents
    assert join(table(spark, [])).count() == 0
    text = "some words that are the same in both of them " * 20_000
    odd = [(None, text), (4, text), (4, text), (9, text + "end"), (9, "another text of these words"), (7, "another text of these words"), (None, "alone here")]
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in join(table(spark, odd)).collect())
    # the long texts share 10 of 11 shingles, and the other text of document 9 is that of document 7
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4), (7, 4), (9, 4), (9, 4)]
