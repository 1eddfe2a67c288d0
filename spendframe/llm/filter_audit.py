"""What each text filter removes, and what it still removes when other filters run before it."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import combinations, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.llm.common import WORD_GAP, staged

#: Counts that the audit adds up over id ranges.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that one text decides: A under 200 words, B over half of the words
    repeated, C over 2 % capitals, D signs of code and markup."""
    words = F.array_remove(F.split(text, WORD_GAP), "")
    # one array with one element, so that the words are split off once
    counts = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).cast("bigint").alias("all"), F.size(F.array_distinct(w)).cast("bigint").alias("distinct")))[0]
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": counts["all"] < 200,
        "B": 100 * counts["distinct"] < 50 * counts["all"],
        "C": 100 * capitals.cast("bigint") > 2 * F.length(text).cast("bigint"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, doc_id, A..E, good, toxic) per part and document; E: a smaller doc_id has the same text.

    part is the source, '' for null. Rows that repeat a doc_id in a part are
    one document, which fails what any of them fails; rows without doc_id are
    left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.where("doc_id IS NOT NULL").select(
        F.coalesce("source", F.lit("")).alias("part"), F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    rows = staged(rows.select("part", "doc_id", F.unhex(F.sha2("text", 256)).alias("same"), F.struct(
        *[test.alias(name) for name, test in text_filters(F.col("text")).items()]).alias("fails")))
    # the first document of each text, joined back by its id: no task meets all copies of a text
    first = rows.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(first, ["doc_id", "same"], "left").join(marks, "doc_id", "left")
    return rows.groupBy("part", "doc_id").agg(
        *[F.max(f"fails.{name}").alias(name) for name in "ABCD"],
        F.max(F.col("_first").isNull()).alias("E"),
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("good", "toxic")],
    )


def posting_lists(failed: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Sorted id lists per part and id range: all ids, those failing each filter, good and toxic ones.

    A range is one Arrow batch of an id-sorted partition, so no list grows with
    the corpus, and a part that holds most documents is spread over many ranges.
    """
    names = ["every", *filters, "good", "toxic"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists: dict[str, list[list[int]]] = {}
            for part, doc_id, *marks in zip(*[c.to_pylist() for c in b.columns], strict=True):
                own = lists.get(part) or lists.setdefault(part, [[] for _ in names])
                own[0].append(doc_id)
                for ids, mark in zip(own[1:], marks, strict=True):
                    if mark:
                        ids.append(doc_id)
            ids = pa.list_(pa.int64())
            columns = [pa.array([x[i] for x in lists.values()], ids) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([pa.array(list(lists), pa.string()), *columns], ["part", *names])

    rows = failed.select("part", "doc_id", *names[1:])
    schema = "part string, " + ", ".join(f"{n} array<bigint>" for n in names)
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(each, schema)


def gallop(ids: list[int], value: int, start: int) -> int:
    """First position from start on whose id is at least value, in steps that double."""
    step, end = 1, start
    while end < len(ids) and ids[end] < value:
        start, end, step = end + 1, end + step, 2 * step
    return bisect_left(ids, value, start, min(end, len(ids)))


def union(lists: Sequence[list[int]]) -> list[int]:
    """Sorted ids of any of several sorted lists; runs of one list are copied whole."""
    heads = [[ids[0], k, 0] for k, ids in enumerate(lists) if ids]
    out: list[int] = []
    while len(heads) > 1:
        heads.sort()
        value, k, at = heads[0]
        upto = heads[1][0]
        end = gallop(lists[k], upto, at)
        out += lists[k][at:end]
        if end < len(lists[k]) and lists[k][end] == upto:
            end += 1  # the other list still has this id
        if end < len(lists[k]):
            heads[0] = [lists[k][end], k, end]
        else:
            heads.pop(0)
    for _, k, at in heads:
        out += lists[k][at:]
    return out


def difference(ids: list[int], gone: list[int]) -> list[int]:
    """Sorted ids that don't stand in the other sorted list."""
    out: list[int] = []
    i = j = 0
    while i < len(ids):
        j = gallop(gone, ids[i], j)
        if j == len(gone):
            return out + ids[i:]
        end = gallop(ids, gone[j], i)
        out += ids[i:end]
        i = end + (end < len(ids) and ids[end] == gone[j])
    return out


def interactions(lists: DataFrame, filters: Sequence[str]) -> DataFrame:
    """COUNTS per part, filter and set of filters run before it (`before`, sorted names).

    unique_fails and shapley are the filter's own and stand in every row of it.
    shapley adds up what the filter removes over all orders of the filters.
    """
    k = len(filters)
    befores = [(f, others) for f in filters for n in range(k) for others in combinations([x for x in filters if x != f], n)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for part, every, *rest in zip(*b.columns, strict=True):
                part, (*fails, good, toxic) = part.as_py(), [x.as_py() for x in rest]
                fails = dict(zip(filters, fails, strict=True))
                gone = {c: union([fails[f] for f in c]) for n in range(k) for c in combinations(filters, n)}
                removed = {(f, before): difference(fails[f], gone[before]) for f, before in befores}
                shapley = dict.fromkeys(filters, 0)
                for (f, before), ids in removed.items():
                    shapley[f] += math.factorial(len(before)) * math.factorial(k - 1 - len(before)) * len(ids)
                for (f, before), ids in removed.items():
                    others = tuple(x for x in filters if x != f)
                    lost = [len(ids) - len(difference(ids, marked)) for marked in (good, toxic)]
                    rows.append((part, f, "".join(before), len(every) - len(gone[before]) - len(ids), len(ids),
                                 len(fails[f]) - len(ids), len(removed[f, others]), *lost, shapley[f]))
            kinds = [pa.string()] * 3 + [pa.int64()] * len(COUNTS)
            cols = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, kinds, strict=True)], ["part", "filter", "before", *COUNTS])

    schema = "part string, filter string, before string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    counted = lists.mapInArrow(each, schema)
    return counted.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in COUNTS])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, filter, COUNTS) for every order of the filters A to E.

    The filters run from left to right. kept, removed: documents left and
    removed at this step; redundant: those that fail its filter but were
    removed before; unique_fails: those that fail no other filter; good_lost,
    toxic_lost: removed ones labelled good or toxic; shapley: what the filter
    removes, summed over all orders. Empty and null texts are documents
    without words, and equal each other. An empty table gives no rows.
    """
    filters = "ABCDE"
    lists = staged(posting_lists(failures(docs, labels), filters))
    steps = [("".join(o), i + 1, f, "".join(sorted(o[:i]))) for o in permutations(filters) for i, f in enumerate(o)]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before string")
    counted = interactions(lists, filters).join(F.broadcast(orders), ["filter", "before"])
    return counted.select("part", "filter_order", "step", "filter", *COUNTS)
