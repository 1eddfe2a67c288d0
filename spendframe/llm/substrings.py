"""Remove passages that already stand earlier in the corpus, whatever documents they are in."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text hashed at once by a task, and text whose windows one shard compares.
CHUNK_BYTES, SHARD_BYTES = 6 << 20, 12 << 20
#: Values hashed in one pass, to bound what is held beside them.
STEP = 1 << 18
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ODD = np.random.default_rng(7).integers(0, 1 << 63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache
def powers(base: int, n: int) -> np.ndarray:
    """base to the power 0 .. n - 1, modulo 2 ** 64."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def rolling(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: np.uint64) -> np.ndarray:
    """64-bit hashes of values[starts[k]:stops[k]]; starts and stops rise. A few passes, however long the parts are."""
    out, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        low = starts[k]
        to = max(k + 1, int(np.searchsorted(stops, low + STEP, "right")))
        a, b = starts[k:to] - low, stops[k:to] - low
        n = 1 << int(max(b[-1] + 1, STEP)).bit_length()
        part = values[low : stops[to - 1]]
        part = _BYTE[part] if part.dtype == np.uint8 else part
        sums = np.concatenate(([np.uint64(0)], np.cumsum(part * powers(int(base), n)[: len(part)])))
        back = powers(pow(int(base), -1, 1 << 64), n)
        out[k:to] = mixed((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64))
        k = to
    return out


def window_hashes(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text number, first word) of every run of `window` words inside one text, in order."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True))
    starts, stops = edges[::2], edges[1::2]
    words = rolling(data, starts, stops, _ODD[0])
    ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate(([0], np.searchsorted(starts, ends)))  # each text's first word
    n = np.maximum(np.diff(first) - window + 1, 0)
    text = np.repeat(np.arange(len(texts)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    begin = first[text] + at
    return rolling(words, begin, begin + window, _ODD[1]), text, at


def packed(*columns: np.ndarray) -> bytes:
    """Columns byte by byte: first all lowest bytes, then the next; equal high bytes compress to nothing."""
    return b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns)


def unpacked(data: bytes, kinds: list[str]) -> list[np.ndarray]:
    sizes = [np.dtype(k).itemsize for k in kinds]
    n, at, out = len(data) // sum(sizes), 0, []
    for kind, size in zip(kinds, sizes, strict=True):
        planes = np.frombuffer(data, np.uint8, n * size, at).reshape(size, n)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
        at += n * size
    return out


def _places(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((at, ids))
    return ids[order], at[order]


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, starts): windows of words that also start earlier in docs, packed as steps from one to the next.

    Windows are dealt to shards by their hash. A task first settles what
    repeats within its own chunk and sends each window once, so a passage
    that stands in a third of all documents reaches its shard once per chunk.
    A shard keeps a window's earliest place and sends the others on, dealt by
    document, many documents to a row.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))

    def dealt(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        ids = np.array([r[0] for r in rows], np.int64)
        key, text, at = window_hashes([r[1] for r in rows], window)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(key) else np.zeros(0, bool)
        lead = order[np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))] if len(key) else order
        # rows of one doc_id are one document: equal places in them don't make each other repeats
        again = order[~fresh & ((ids[text[lead]] != ids[text[order]]) | (at[lead] != at[order]))]
        again.sort()
        out = [(k, 0, packed(ids[text[x]], at[x].astype("<u4"))) for k, x in enumerate(np.array_split(again, shards)) if len(x)]
        once = order[fresh]
        shard = ((key[once] >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        for k, x in enumerate(np.split(once, np.searchsorted(shard, np.arange(1, shards, dtype=np.uint64)))):
            if len(x):
                x = np.sort(x)
                low = np.ascontiguousarray(key[x].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]).view("V7").reshape(-1)
                out.append((k, 1, packed(np.diff(ids[text[x]], prepend=0), at[x].astype("<u4"), low)))
        cols = list(zip(*out, strict=True)) or [(), (), ()]
        kinds = (pa.int32(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)], ["shard", "open", "data"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for doc, text in zip(b.column(0), b.column(1), strict=True):
                held.append((doc.as_py(), text.as_buffer().to_pybytes()))
                size += len(held[-1][1])
                if size >= CHUNK_BYTES:
                    yield dealt(held)
                    held, size = [], 0
        if held:
            yield dealt(held)

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, at, low, done = [], [], [], []
        for b in batches:
            for is_open, data in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                if is_open:
                    x, y, z = unpacked(data, ["<i8", "<u4", "V7"])
                    ids.append(np.cumsum(x))
                    at.append(y)
                    low.append(z)
                else:
                    done.append(unpacked(data, ["<i8", "<u4"]))
        if ids:
            done.append(later(ids, at, low))
        if done:
            doc, start = _places(*map(np.concatenate, zip(*done, strict=True)))
            part = (mixed(doc.view(np.uint64)) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(shards + 1))
            rows = [(k, order[cuts[k] : cuts[k + 1]]) for k in range(shards) if cuts[k] < cuts[k + 1]]
            data = [packed(np.diff(doc[x], prepend=0), start[x]) for _, x in rows]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array(data, pa.binary())], ["part", "data"])

    def later(ids: list[np.ndarray], at: list[np.ndarray], low: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places of the windows of one shard that have an earlier one."""
        doc, start = np.concatenate(ids), np.concatenate(at)
        key = np.zeros((len(doc), 8), np.uint8)
        key[:, :7] = np.concatenate(low).view(np.uint8).reshape(-1, 7)
        key = key.reshape(-1).view("<u8")
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]  # hashes seen twice or more
        order = order[np.lexsort((start[order], doc[order], key[order]))]
        k, d, s = key[order], doc[order], start[order]
        fresh = np.concatenate(([True], k[1:] != k[:-1])) if len(k) else np.zeros(0, bool)
        lead = np.maximum.accumulate(np.where(fresh, np.arange(len(k)), 0))
        again = (d != d[lead]) | (s != s[lead])
        return d[again], s[again]

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [unpacked(data, ["<i8", "<u4"]) for b in batches for data in b.column(1).to_pylist()]
        if not parts:
            return
        doc, start = _places(np.concatenate([np.cumsum(d) for d, _ in parts]), np.concatenate([s for _, s in parts]))
        cuts = [0, *(np.flatnonzero(np.diff(doc)) + 1).tolist(), len(doc)]
        rows = [packed(np.diff(start[a:b], prepend=0).astype("<u4")) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(doc[cuts[:-1]], pa.int64()), pa.array(rows, pa.binary())], ["doc_id", "starts"])

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    rows = texts.mapInArrow(hashed, "shard int, open int, data binary")
    places = rows.repartitionById(shards, F.col("shard")).mapInArrow(settled, "part int, data binary")
    return places.repartitionById(shards, F.col("part")).mapInArrow(by_document, "doc_id bigint, starts binary")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) per row of docs.

    A word goes if it is covered by a run of `window` words that also starts
    earlier: in a document of smaller doc_id, or further up in the same one.
    Runs are judged on docs as they are, not on what is left. Words are parted
    by ASCII white space and joined by one space. Null texts have no words. A
    row without doc_id is no earlier or later than others and stays whole;
    rows that repeat a doc_id are taken for the same text.
    """
    repeats = repeated_windows(docs, window)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).join(repeats, "doc_id", "left")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, starts in zip(b.column(1), b.column(2), strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                n = len(words)
                if starts.is_valid:
                    edge = np.zeros(n + window + 1, np.int64)
                    at = np.unique(np.cumsum(unpacked(starts.as_py(), ["<u4"])[0].astype(np.int64)))
                    at = at[at + window <= n]
                    edge[at] += 1
                    edge[at + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:n]) == 0).tolist()]
                out.append((n, n - len(words), b" ".join(words)))
            cols = list(zip(*out, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()), pa.array(cols[2], pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    out = rows.mapInArrow(each, "doc_id bigint, n_words bigint, n_removed bigint, kept_text binary")
    return out.withColumn("kept_text", F.col("kept_text").cast("string"))
