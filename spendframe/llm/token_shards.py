"""Token sequences in a keyed random order, laid out in shards of fixed stride."""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.llm.common import staged

#: How byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of Unicode white space too long for the pattern, which steps back through them.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
ROUNDS = 6


class Tokenizer:
    """Byte-level tokenizer with an id of its own for the end of a text."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.end = max(ranks.values(), default=-1) + 1
        self.ranks = ranks
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def unsplit(self):
        """The same vocabulary for a text that is one piece."""
        import tiktoken

        return tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def pieces(self, text: str) -> Iterator[np.ndarray]:
        """Ids of a text in order, its long runs of white space apart.

        The pattern takes such a run as one piece, but for a last character
        that it leaves to the word that follows.
        """
        at = 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            yield self.encoding.encode_to_numpy(text[at : gap.start()], disallowed_special=())
            yield self.unsplit.encode_to_numpy(text[gap.start() : end], disallowed_special=())
            at = end
        yield self.encoding.encode_to_numpy(text[at:], disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """The whole text's ids and the end id."""
        try:
            ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # the pattern ran out of steps
            ids = np.concatenate(list(self.pieces(text)))
        return np.append(ids, np.uint32(self.end))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file: base64 of the bytes and the id in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], length: int = 1024) -> DataFrame:
    """(doc_id, piece, n_tokens, tokens): each text's ids and an end id, cut into sequences of equal length.

    tokens holds `length` little-endian 16-bit ids (32-bit beyond 65,536 ids);
    after the n_tokens own ones the last sequence repeats the end id. Null and
    empty texts have one sequence with the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = "<u2" if max(ranks.values(), default=0) < 65_535 else "<u4"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # what is held at once stays small
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True):
                    ids = tokenizer.encode(text or "").astype(kind)
                    for piece, at in enumerate(range(0, len(ids), length)):
                        own = ids[at : at + length]
                        full = np.full(length, tokenizer.end, dtype=kind)
                        full[: len(own)] = own
                        rows.append((doc, piece, len(own), full.tobytes()))
                cols = zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in cols], ["doc_id", "piece", "n_tokens", "tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id bigint, piece int, n_tokens int, tokens binary"
    )


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Keyed permutation of 0 .. size - 1: a Feistel network, walked until it lands below size."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for k in keys:
            h = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((h >> np.uint64(32)) & mask)
        return (left << shift) | right

    out = once(np.asarray(index).astype(np.uint64))
    while (over := np.flatnonzero(out >= size)).size:
        out[over] = once(out[over])
    return out.astype(np.int64)


def training_order(sequences: DataFrame, key: int = 0, shard_rows: int = 8192) -> DataFrame:
    """sequences with slot, shard and row, partitioned and sorted by slot.

    Slots are a keyed permutation of 0 .. n - 1. Shard s holds the slots from
    s * shard_rows on, row by row: a reader that stops after slot k goes on
    at shard k // shard_rows, row k % shard_rows. sequences is written once;
    a sequence's number is its place in the written files.
    """
    written = staged(sequences).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = written.groupBy("_file").agg(F.count("_row").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    files = staged(files.select("_file", F.coalesce(before, F.lit(0)).alias("_from"), "_n"))
    total = files.agg(F.sum("_n")).first()[0] or 0

    @F.pandas_udf("bigint")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    rows = written.join(F.broadcast(files.drop("_n")), "_file")  # one short row per written file
    rows = rows.withColumn("slot", slot(F.col("_from") + F.col("_row"))).drop("_file", "_from", "_row")
    shards = max(1, -(-total // shard_rows))
    each = -(-shards // 20_000)  # shards per partition
    rows = rows.withColumn("shard", F.expr(f"slot div {shard_rows}")).withColumn("row", (F.col("slot") % shard_rows).cast("int"))
    return rows.repartitionById(-(-shards // each), F.expr(f"cast(shard div {each} as int)")).sortWithinPartitions("slot")


def shard_bytes(ordered: DataFrame) -> DataFrame:
    """(shard, rows, data) of training_order's result: each shard's sequences as one run of bytes of fixed stride."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([now], pa.int64()), pa.array([len(held)], pa.int32()), pa.array([b"".join(held)], pa.binary())],
                ["shard", "rows", "data"],
            )

        for b in batches:
            for shard, data in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if held and shard != now:
                    yield out()
                    held = []
                now = shard
                held.append(data)
        if held:
            yield out()

    return ordered.select("shard", "tokens").mapInArrow(each, "shard bigint, rows int, data binary")


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write each shard of training_order's result to a file of its own in a shared folder; (shard, rows, path).

    folder is an absolute path or a URI. Row r of a file starts at r times the
    stride, so a reader can stop and go on anywhere. A file gets its name once
    it is whole, and a repeated task replaces it with the same bytes.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for b in batches:
            paths = []
            for shard, data in zip(b.column(0).to_pylist(), b.column(2), strict=True):
                paths.append(f"{root}/shard-{shard:08d}.bin")
                unfinished = f"{paths[-1]}.{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished) as out:
                    out.write(data.as_buffer())
                store.move(unfinished, paths[-1])
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(paths, pa.string())], ["shard", "rows", "path"])

    return staged(shard_bytes(ordered).mapInArrow(each, "shard bigint, rows int, path string"))
