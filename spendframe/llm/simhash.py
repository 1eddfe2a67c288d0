"""Near-duplicate texts by 64-bit SimHash, linked through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.llm.common import connected_components, staged

#: Sets up to this size are compared pair by pair.
LEAF = 512
#: Most pairs compared at once, to bound a task's memory.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased; a text of fewer words than a shingle is one shingle.
    A bit is set if over half of the shingle hashes (XXH64, seed 42) set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: -shingle])) if len(words) > shingle else np.zeros(1, np.int64)
    stops = ends[shingle - 1 :] - 1 if len(words) >= shingle else ends[-1:] - 1
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), 1 << 16):
        part = zip(starts[k : k + (1 << 16)].tolist(), stops[k : k + (1 << 16)].tolist(), strict=True)
        h = np.array([hashed(joined[a:b], 42) for a, b in part], dtype="<u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(starts), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp) per row of docs; fp is the fingerprint as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id bigint, fp bigint"
    )


class Links:
    """Linked groups of one shard's fingerprints, found with a vantage-point tree.

    Distances to a vantage point split a set at their median; by the triangle
    inequality only points within max_bits of the split can be linked across
    it, so only those two bands are compared with each other.
    """

    def __init__(self, fps: np.ndarray, max_bits: int):
        self.fps, self.max_bits = fps, max_bits
        self.root = np.arange(len(fps))
        self.within(np.arange(len(fps)))

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        """Unite the groups of i[k] and j[k]; each group is named by its smallest member."""
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            a, b, i, j = a[apart], b[apart], i[apart], j[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up

    def pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        step = max(1, PAIRS_AT_ONCE // max(1, len(b)))
        for k in range(0, len(a), step):
            near = np.bitwise_count(self.fps[a[k : k + step], None] ^ self.fps[b][None, :]) <= self.max_bits
            i, j = np.nonzero(near)
            self.join(a[k : k + step][i], b[j])

    def split(self, at: int, *sets: np.ndarray) -> tuple[int, list[np.ndarray]]:
        away = [np.bitwise_count(self.fps[s] ^ self.fps[at]).astype(np.int64) for s in sets]
        return int(np.median(np.concatenate(away))), away

    def within(self, a: np.ndarray) -> None:
        todo = [a]
        while todo:
            a = todo.pop()
            if len(a) <= LEAF:
                self.pairs(a, a)
                continue
            mid, (d,) = self.split(a[0], a)
            near, far = a[d <= mid], a[d > mid]
            if not len(far):
                self.pairs(a, a)
                continue
            todo += [near, far]
            self.across(a[(d <= mid) & (d > mid - self.max_bits)], a[(d > mid) & (d <= mid + self.max_bits)])

    def across(self, a: np.ndarray, b: np.ndarray) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if len(a) * len(b) <= LEAF * LEAF:
                self.pairs(a, b)
                continue
            mid, (d, e) = self.split(a[0], a, b)
            r = self.max_bits
            parts = [
                (a[d <= mid], b[e <= mid]),
                (a[d > mid], b[e > mid]),
                (a[(d <= mid) & (d > mid - r)], b[(e > mid) & (e <= mid + r)]),
                (a[(d > mid) & (d <= mid + r)], b[(e <= mid) & (e > mid - r)]),
            ]
            if sum(len(x) * len(y) for x, y in parts) > 0.8 * len(a) * len(b):
                self.pairs(a, b)
            else:
                todo += parts


def shard_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges (a, b) that connect all fingerprints of at most max_bits differing bits.

    prints: distinct fp with rep, a document that has it. The 64 bits are cut
    into max_bits + 1 blocks. A shard holds the fingerprints at Hamming
    distance 0 from one value of one block; two linked fingerprints agree in
    at least one block, so each fingerprint visits one shard per block and no
    link is lost. A shard returns one edge per linked fingerprint, to the
    smallest document of its group, however many pairs are linked.
    """
    blocks = np.linspace(0, 64, max_bits + 2).astype(int)
    keys = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("fp", int(lo)).bitwiseAND(F.lit((1 << int(hi - lo)) - 1)).alias("value"),
        )
        for i, (lo, hi) in enumerate(zip(blocks[:-1], blocks[1:], strict=True))
    ]
    rows = prints.select(F.explode(F.array(*keys)).alias("k"), "fp", "rep").select("k.block", "k.value", "fp", "rep")

    def linked(fp: np.ndarray, rep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(rep, kind="stable")
        fp, rep = fp[order].view(np.uint64), rep[order]
        root = Links(fp, max_bits).root
        out = root != np.arange(len(root))
        return rep[out], rep[root[out]]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def flush(rows: list[np.ndarray]) -> pa.RecordBatch:
            key = rows[0] * (1 << 40) + rows[1]
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1, [len(key)]))
            found = [linked(rows[2][s:e], rows[3][s:e]) for s, e in zip(cuts[:-1], cuts[1:], strict=True) if e - s > 1]
            a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            now = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            cut = int(np.argmax((now[0] == now[0][-1]) & (now[1] == now[1][-1])))
            if cut:  # the last shard may go on in the next batch
                held.append([c[:cut] for c in now])
                yield flush([np.concatenate(c) for c in zip(*held, strict=True)])
                held = []
            elif held and (held[-1][0][-1], held[-1][1][-1]) != (now[0][0], now[1][0]):
                yield flush([np.concatenate(c) for c in zip(*held, strict=True)])
                held = []
            held.append([c[cut:] for c in now])
        if held:
            yield flush([np.concatenate(c) for c in zip(*held, strict=True)])

    dealt = rows.repartition("block", "value").sortWithinPartitions("block", "value")
    return dealt.mapInArrow(each, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of docs.

    Texts are linked if their fingerprints differ in at most max_bits bits;
    component_id is the smallest doc_id reachable over links. Null and
    wordless texts have fingerprint zero and are linked like any other. Rows
    that repeat a doc_id are one document. A row without doc_id links nothing;
    it gets the component of its equals that have an id, else null.
    """
    prints = staged(fingerprints(docs, shingle))
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")))
    edges = shard_links(distinct.where("rep IS NOT NULL"), max_bits)
    same_id = prints.where("doc_id IS NOT NULL").join(distinct, "fp").where("doc_id <> rep")
    repeated = prints.groupBy("doc_id").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo <> hi")
    edges = edges.union(same_id.join(repeated, "doc_id", "left_semi").select("doc_id", "rep"))
    groups = connected_components(edges)
    named = distinct.join(groups, distinct.rep == groups.node, "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """docs without the documents that have a near duplicate of smaller doc_id.

    One document of each linked group stays, the one of smallest doc_id. Rows
    without doc_id stay; rows that repeat a doc_id stay or go together.
    """
    extra = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
