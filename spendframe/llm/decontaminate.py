"""Find benchmark items inside training documents: BM25 with block-max WAND, then overlap checks."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.llm.toxicity import tokens

#: Most bytes of item text in one index; larger test sets are searched index by index.
INDEX_BYTES = 32 << 20
#: Postings whose largest weight is kept together.
BLOCK = 64


def shingles(words: list[bytes], n: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


class ItemIndex:
    """Inverted index of test items; an item's BM25 weights are scaled to add up to 1.

    An item is its id and text, with its answer after them if it has one.
    A passage's score for an item is the weight of the item's words that it
    has: 1 if it has all of them.
    """

    def __init__(self, items: list[tuple], threshold: float = 0.6, overlap: float = 0.8, shingle: int = 5):
        self.threshold, self.overlap, self.shingle = threshold, overlap, shingle
        self.items = []
        for item_id, text, *answers in items:
            answer = " ".join(a for a in answers if a)
            words = tokens(f"{text} {answer}")
            if words:
                self.items.append((item_id, words, tokens(text), set(tokens(answer))))
        self.stride = max((len(x[1]) for x in self.items), default=1)
        postings = defaultdict(list)
        rare = defaultdict(list)
        df = Counter(w for x in self.items for w in set(x[1]))
        mean = sum(len(x[1]) for x in self.items) / max(1, len(self.items))
        for i, (_, words, _, _) in enumerate(self.items):
            length = 1.2 * (0.25 + 0.75 * len(words) / mean)
            raw = {
                w: math.log(1 + (len(self.items) - df[w] + 0.5) / (df[w] + 0.5)) * tf * 2.2 / (tf + length)
                for w, tf in Counter(words).items()
            }
            total, rest = sum(raw.values()), 0.0
            for w, x in sorted(raw.items(), key=lambda p: (p[1], p[0])):
                postings[w].append((i, x / total))
                rest += x / total
                if rest > threshold / 2:  # commoner words add up to half the threshold at most
                    rare[w].append((i, x / total))
        self.rare = {w: k for k, w in enumerate(rare)}
        self.rare_from = np.cumsum([0, *map(len, rare.values())])
        self.rare_items = np.array([i for found in rare.values() for i, _ in found], dtype=np.int64)
        self.rare_weights = np.array([x for found in rare.values() for _, x in found])
        self.postings = {}
        for w, found in postings.items():
            ids, weights = [i for i, _ in found], [x for _, x in found]
            blocks = [(ids[min(k + BLOCK, len(ids)) - 1], max(weights[k : k + BLOCK])) for k in range(0, len(ids), BLOCK)]
            self.postings[w] = (ids, weights, blocks, max(weights))

    def retrieve(self, words: set[bytes]) -> list[tuple[int, float]]:
        """(item, score) of all items that score the threshold or more, by block-max WAND."""
        least, out = self.threshold, []
        cursors = [[p[0][0], 0, p] for w in words if (p := self.postings.get(w))]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for k, c in enumerate(cursors):
                bound += c[2][3]
                if bound >= least - 1e-9:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, ends = 0.0, [cursors[pivot + 1][0]] if pivot + 1 < len(cursors) else []
            for c in cursors[: pivot + 1]:
                blocks, b = c[2][2], c[1] // BLOCK
                while b < len(blocks) and blocks[b][0] < item:
                    b += 1
                if b < len(blocks):
                    bound += blocks[b][1]
                    ends.append(blocks[b][0] + 1)
            if bound < least - 1e-9:  # no item before the nearest block end can reach it
                goal = max(item + 1, min(ends)) if ends else item + 1
            else:
                score = 0.0
                for c in cursors[: pivot + 1]:
                    self._forward(c, item)
                    if c[0] == item:
                        score += c[2][1][c[1]]
                if score >= least - 1e-9:
                    out.append((item, score))
                goal = item + 1
            for c in cursors[: pivot + 1]:
                self._forward(c, goal)
            cursors = [c for c in cursors if c[0] >= 0]
        return out

    @staticmethod
    def _forward(cursor: list, goal: int) -> None:
        """Move to the first posting of item goal or later, by blocks; item -1: none is left."""
        ids, _, blocks, _ = cursor[2]
        at, b = cursor[1], cursor[1] // BLOCK
        if cursor[0] < 0 or cursor[0] >= goal:
            return
        while b < len(blocks) and blocks[b][0] < goal:
            b += 1
            at = b * BLOCK
        while at < len(ids) and ids[at] < goal:
            at += 1
        cursor[0], cursor[1] = (ids[at], at) if at < len(ids) else (-1, at)

    def passages(self, words: list[bytes]) -> list[int]:
        """Numbers of the passages whose rarer words alone may lift an item to the threshold.

        An item's commoner words weigh half the threshold at most, so the
        others must weigh as much. Passage k covers strides k and k + 1.
        """
        ids = np.fromiter(map(self.rare.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(ids >= 0)
        first, n = self.rare_from[ids[at]], self.rare_from[ids[at] + 1] - self.rare_from[ids[at]]
        posting = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        key = np.repeat(at // self.stride, n) * len(self.items) + self.rare_items[posting]
        key = np.concatenate((key, key - len(self.items)))
        order = np.argsort(key, kind="stable")
        key, weight = key[order], np.tile(self.rare_weights[posting], 2)[order]
        if not len(key):
            return []
        starts = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1))
        enough = np.add.reduceat(weight, starts) >= self.threshold / 2 - 1e-9
        return np.unique(np.maximum(key[starts][enough] // len(self.items), 0)).tolist()

    def matches(self, text: str | None) -> dict[int, tuple[int, float, float, float]]:
        """item_id: (first word of the passage, score, question overlap, answer overlap) for items the text holds.

        Passages are two strides long and start a stride apart, so one of them
        holds any occurrence whole.
        """
        words, found = tokens(text), {}
        for k in self.passages(words):
            passage = words[k * self.stride : (k + 2) * self.stride]
            for i, score in self.retrieve(set(passage)):
                item_id, item, question, answer = self.items[i]
                if self.held(item, passage) < self.overlap:
                    continue
                q, a = self.held(question, passage), sum(w in passage for w in answer) / max(1, len(answer))
                if (a >= self.overlap or not answer) and (item_id not in found or found[item_id][1] < score):
                    found[item_id] = (k * self.stride, score, q, a if answer else 1.0)
        return found

    def held(self, part: list[bytes], passage: list[bytes]) -> float:
        """Share of a part's shingles that stand in the passage; a shorter part is one shingle."""
        n = min(self.shingle, len(part))
        own = shingles(part, n)
        return len(own & shingles(passage, n)) / len(own) if own else 1.0


def item_indexes(items: DataFrame, **options) -> Iterator[ItemIndex]:
    """Indexes of bounded size that together hold every item of (item_id, text) or (item_id, text, answer)."""
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    items = items.where("text IS NOT NULL").select("item_id", "text", F.coalesce(answer.cast("string"), F.lit("")).alias("answer"))
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("answer"))).first()[0] or 0
    parts = -(-size // INDEX_BYTES)
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        yield ItemIndex(sorted((r.item_id, r.text, r.answer) for r in rows if r.item_id is not None), **options)


def contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """(doc_id, item_id, word, score, question_overlap, answer_overlap): test items found in docs.

    An item is found where a passage holds `overlap` (0.8) of its five-word
    shingles; a text shorter than a shingle is one shingle. If items have a
    column `answer` beside the question in `text`, both make up the item, and
    the passage must hold as much of the answer's words too. Case and ASCII punctuation don't count. A document has one row
    for each item, that of its best passage from word `word` on. Null and
    empty texts and items have no row; without items the result is empty.
    """
    schema = "doc_id bigint, item_id bigint, word bigint, score double, question_overlap double, answer_overlap double"
    spark, out = docs.sparkSession, None
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    for index in item_indexes(items, **options):
        shared = spark.sparkContext.broadcast(index)

        def each(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                found = [
                    (doc.as_py(), item, *what)
                    for doc, text in zip(b.column(0), b.column(1), strict=True)
                    for item, what in shared.value.matches(text.as_py()).items()
                ]
                cols = list(zip(*found, strict=True)) or [()] * 6
                kinds = [pa.int64()] * 3 + [pa.float64()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(cols, kinds, strict=True)],
                    ["doc_id", "item_id", "word", "score", "question_overlap", "answer_overlap"],
                )

        found = rows.mapInArrow(each, schema)
        out = found if out is None else out.union(found)
    return spark.createDataFrame([], schema) if out is None else out


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """docs without the rows whose text holds a test item; all columns stay as they are."""
    at = docs.columns.index("text")
    for index in item_indexes(items, **options):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def each(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield b.filter(pa.array([not shared.value.matches(t.as_py()) for t in b.column(at)], pa.bool_()))

        docs = docs.mapInArrow(each, docs.schema)
    return docs
