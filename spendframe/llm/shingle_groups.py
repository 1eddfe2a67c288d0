"""Documents that share most of their word shingles, found through groups of similar documents.

An exact similarity join in three steps. Documents that could be linked
agree in at least one bucket of their shingles, so they fall into one family.
Families are cut into groups of bounded size, and each group is matched with
each group of its family. A group's token union bounds how much of another
document any of its members can share; only where the bound allows a link
are the members compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.llm.common import broadcast_if_small, connected_components, staged

#: Documents and shingles of one group; more documents of a family make more groups.
GROUP_DOCUMENTS = 1024
GROUP_SHINGLES = 1 << 20
#: Columns of the shingle matrix that are held at once.
MATRIX_COLUMNS = 4096
#: Ways of dealing shingles into buckets that are tried before an empty bucket counts as content.
MOST_DEALS = 8


class _Hashes(dict):
    """Hash of each word, found once per word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def mixed(x: np.ndarray) -> np.ndarray:
    """Whole numbers with all 64 bits stirred."""
    x = x.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int = 3, hashes: _Hashes | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = _Hashes() if hashes is None else hashes
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    n = max(1, len(h) - words + 1)
    out = np.full(n, min(words, len(h)), np.uint64)
    for k in range(min(words, len(h))):
        out = mixed(out + h[k : k + n])
    return np.unique(out)


class Sizes:
    """Classes of set sizes, and how far linked sets of a class can differ.

    Sets are linked if percent * union <= 100 * intersection. Classes are so
    wide that a set's partners lie in its own class and the two beside it.
    """

    def __init__(self, percent: int = 90):
        self.percent, self.starts = percent, [1]

    def level(self, n: int) -> int:
        """Class of sets of n shingles."""
        while self.starts[-1] <= n:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.starts, n, "right")) - 1

    def buckets(self, level: int) -> int:
        """One more than the most shingles in which a set of this class and a linked one, not smaller, differ."""
        self.level(self.starts[-1] if level + 1 >= len(self.starts) else 1)
        most = self.starts[level + 1] - 1
        both = most + most * 100 // self.percent
        return both * (100 - self.percent) // (100 + self.percent) + 1


def bucket_keys(shingles: np.ndarray, sizes: Sizes) -> np.ndarray:
    """Keys of a set's buckets; two linked sets have one in common.

    Linked sets differ in fewer shingles than there are buckets, so one bucket
    holds the same in both. An empty bucket says little: sets that have one
    deal their shingles out once more in another way instead.
    """
    if not len(shingles):
        return np.zeros(0, np.int64)
    own, out = sizes.level(len(shingles)), []
    for level in {own, max(0, own - 1)}:
        n = sizes.buckets(level)
        for deal in range(MOST_DEALS):
            stirred = mixed(shingles + np.uint64(2 * deal + 1))
            bucket = (stirred >> np.uint64(32)).astype(np.int64) % n
            order = np.argsort(bucket, kind="stable")
            full, first = np.unique(bucket[order], return_index=True)
            content = np.add.reduceat(mixed(stirred[order]), first)
            out.append(mixed(content + np.uint64((level * MOST_DEALS + deal) << 32) + full.astype(np.uint64)))
            if len(full) == n:
                break
        else:
            empty = np.setdiff1d(np.arange(n), full).astype(np.uint64)
            out.append(mixed(np.uint64(level << 32) + empty))
    return np.concatenate(out).view(np.int64)


def joined_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n items the first item that links i[k]-j[k] connect it to."""
    root = np.arange(n)
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def shared(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of a shares with each of b."""
    out = np.zeros((len(a), len(b)), np.float32)
    if not a or not b:
        return out
    tokens, place = np.unique(np.concatenate(a + b), return_inverse=True)
    row = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in a + b])
    in_a = row < len(a)
    both = np.zeros(len(tokens), np.int8)
    both[place[in_a]] |= 1
    both[place[~in_a]] |= 2
    column = np.cumsum(both == 3) - 1
    keep = both[place] == 3
    row, column = row[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
        block = np.zeros((len(a) + len(b), min(MATRIX_COLUMNS, int(column[hi - 1]) + 1 - start)), np.float32)
        block[row[lo:hi], column[lo:hi] - start] = 1
        out += block[: len(a)] @ block[len(a) :].T
    return out


def within_bound(queries: list[np.ndarray], group: list[np.ndarray], same: bool, percent: int) -> np.ndarray:
    """Queries of which the group's token union holds enough for a link; a group's own members
    are held against the shingles that another member has too."""
    union, times = np.unique(np.concatenate(group), return_counts=True)
    if same:
        union = union[times > 1]
    if not len(union):
        return np.zeros(0, np.int64)
    tokens = np.concatenate(queries)
    found = union[np.minimum(np.searchsorted(union, tokens), len(union) - 1)] == tokens
    sizes = np.array([len(q) for q in queries])
    held = np.add.reduceat(found.astype(np.int64), np.concatenate(([0], np.cumsum(sizes)[:-1])))
    return np.flatnonzero(100 * held >= percent * sizes)


def linked(queries: list[np.ndarray], group: list[np.ndarray], same: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, member) of all links between queries and a group's members."""
    asked = within_bound(queries, group, same, percent)
    open_to = asked if same else within_bound(group, queries, False, percent) if len(asked) else asked
    a, b = [queries[i] for i in asked], [group[i] for i in open_to]
    common = shared(a, b).astype(np.int64)
    total = np.array([len(s) for s in a], np.int64)[:, None] + np.array([len(s) for s in b], np.int64)[None, :] - common
    i, j = np.nonzero((100 * common >= percent * total) & (common > 0))
    return asked[i], open_to[j]


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, same, keys) per row: equal sets have equal `same`."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, hashes = Sizes(percent), _Hashes()
        for b in batches:
            ids, texts = b.columns
            for start in range(0, b.num_rows, 1024):
                sets = [shingle_set(t.as_py(), words, hashes) for t in texts[start : start + 1024]]
                if len(hashes) > 1 << 20:
                    hashes.clear()
                yield pa.RecordBatch.from_arrays([
                    ids[start : start + 1024], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([bucket_keys(s, sizes) for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "same", "keys"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id bigint, n_shingles bigint, same binary, keys array<bigint>")


def families(sets: DataFrame) -> DataFrame:
    """(node, component): documents that agree in a bucket, directly or through others.

    Keys are dealt by range, so one that many documents have is shared out
    among tasks. Each document is tied to the one before it with the same key;
    the few rows at the edges of the ranges are tied afterwards.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for b in batches:
            if not b.num_rows:
                continue
            key, doc = (c.to_numpy() for c in b.columns)
            edges = [(key[0], doc[0])] if last is None else []
            if last is not None:
                key, doc = np.append(last[0], key), np.append(last[1], doc)
            last = key[-1], doc[-1]
            tied = np.flatnonzero((key[1:] == key[:-1]) & (doc[1:] != doc[:-1]))
            k, d = (np.array([e[i] for e in edges], np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(np.append(key[tied], k)), pa.array(np.append(doc[tied], d)), pa.array(np.append(doc[tied + 1], d))], ["key", "a", "b"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([int(x)], pa.int64()) for x in (last[0], last[1], last[1])], ["key", "a", "b"])

    keys = sets.select(F.explode("keys").alias("key"), "doc_id").repartitionByRange("key", "doc_id")
    ties = staged(keys.sortWithinPartitions("key", "doc_id").mapInArrow(each, "key bigint, a bigint, b bigint"))
    edges = ties.where("a = b")  # two rows of each task
    before = F.lag("b").over(Window.partitionBy("key").orderBy("b"))
    return connected_components(ties.where("a <> b").select("a", "b").union(edges.select("a", before).dropna()))


def grouped(members: DataFrame, words: int) -> DataFrame:
    """(family, parts, part, doc_id, tokens): each family's documents, dealt into `parts` groups of bounded size."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for b in batches:
            for start in range(0, b.num_rows, 256):
                family, ids, texts = (c[start : start + 256] for c in b.columns)
                sets = [shingle_set(t.as_py(), words, hashes) for t in texts]
                hashes.clear()
                yield pa.RecordBatch.from_arrays(
                    [family, ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["family", "doc_id", "n", "tokens"])

    rows = staged(members.select("family", "doc_id", "text").mapInArrow(each, "family bigint, doc_id bigint, n bigint, tokens binary"))
    parts = F.ceil(F.greatest(F.count("*") / GROUP_DOCUMENTS, F.sum("n") / GROUP_SHINGLES))
    large = staged(rows.groupBy("family").agg(parts.alias("parts")).where("parts > 1"))
    rows = rows.join(broadcast_if_small(large), "family", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return rows.select("family", "parts", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "doc_id", "tokens")


def group_links(groups: DataFrame, percent: int) -> DataFrame:
    """(a, b): ties that connect all linked documents of each family, one at most per document and pair of groups.

    Each pair of groups of a family is one piece of work, so a large family is
    shared out among many tasks.
    """
    pairs = groups.select("family", "part", "doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    pairs = pairs.select(
        "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "tokens"
    ).withColumn("pair", F.xxhash64("family", "low", "high"))

    def links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = [np.frombuffer(t.as_py(), np.uint64) for t in rows["tokens"]]
        ids, parts = rows["doc_id"].to_numpy(), rows["part"].to_numpy()
        own = rows["low"][0].as_py() == rows["high"][0].as_py()
        first = np.flatnonzero(parts == parts[0])
        second = first if own else np.flatnonzero(parts != parts[0])
        if len(second):
            i, j = linked([tokens[k] for k in first], [tokens[k] for k in second], own, percent)
            root = joined_roots(len(ids), first[i], second[j])
            tied = np.flatnonzero(root != np.arange(len(ids)))
            return ids[tied], ids[root[tied]]
        return ids[:0], ids[:0]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
        for rows in runs(batches, "pair"):
            if rows.num_rows > 1:
                found.append(links(rows))
            if len(found) > 1024:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])
                found = found[:1]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])

    return pairs.repartition("pair").sortWithinPartitions("pair", "part").mapInArrow(each, "a bigint, b bigint")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key in turn, from batches sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0][key][0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def linked_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of docs.

    Documents are linked if their sets of word shingles have at least percent
    of 100 in common: 100 * intersection >= percent * union. component_id is
    the smallest doc_id reachable over links, the document's own included.
    Null and wordless texts have no shingles and are linked with nothing. Rows
    that repeat a doc_id are one document. A row without doc_id links nothing;
    it gets the component of an equal text that has an id, else null.
    """
    sets = staged(shingle_sets(docs, words, percent))
    named = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = staged(named.groupBy("same").agg(F.min("doc_id").alias("rep")))
    lone = named.join(first.withColumnRenamed("rep", "doc_id"), ["same", "doc_id"], "left_semi")
    kin = staged(families(lone.select("doc_id", "keys")).distinct())
    # texts are read again for the few documents that may be linked; those of a repeated doc_id all take part
    members = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(
        broadcast_if_small(kin.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))), "doc_id")
    edges = staged(group_links(staged(grouped(members, words)), percent))
    same_id = named.join(first, "same").where("doc_id <> rep").select("doc_id", "rep", "same")
    repeated = named.groupBy("doc_id").agg(F.min("same").alias("lo"), F.max("same").alias("hi")).where("lo <> hi")
    edges = edges.union(same_id.join(repeated, "doc_id", "left_semi").select("doc_id", "rep"))
    found = connected_components(edges)
    named = first.join(found, first.rep == found.node, "left").select("same", F.coalesce("component", "rep").alias("_found"))
    rows = sets.drop("keys").join(named, "same", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("_found", "doc_id").alias("component_id"))
