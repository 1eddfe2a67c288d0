"""Toxic passages: maximum-scoring token segments with extreme-value calibration."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.llm.common import staged

#: Punctuation parts words, so that "scum," and "scum" are one token.
PUNCTUATION = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(PUNCTUATION).split()


def stem(word: bytes) -> bytes:
    """What a word shares with others of the same beginning; it stands in for words not learnt."""
    return word[:6] + b"*"


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a score sequence, in linear time.

    No segment can be extended or cut to score more, and none overlap.
    """
    found: list[list[float]] = []  # start, end, sum before, sum after
    total = 0.0
    for i, s in enumerate(scores):
        before, total = total, total + s
        if s <= 0:
            continue
        new = [i, i + 1, before, total]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = int(found[j][4])
            if j < 0 or found[j][3] >= new[3]:
                found.append([*new, j])
                break
            new[0], new[2] = found[j][0], found[j][2]
            del found[j:]
    return [(int(a), int(b), after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Token log-odds with what turns segment scores into a probability."""

    weights: dict[bytes, float]  # significant tokens only
    other: float  # score of every other token, below 0
    rate: float  # of the exponential tail of segment scores in clean text
    slope: float
    offset: float

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Sum of the segments' calibrated scores, and the significant segments (in tokens).

        A segment's chance of turning up in clean text of n tokens is about
        n * exp(-rate * score); only segments expected less than once count.
        """
        words = tokens(text)
        known = self.weights.get
        hits = [(i, s) for i, w in enumerate(words) if (s := known(w) or known(w[:6] + b"*"))]
        if not hits:
            return 0.0, []
        runs, spans, at = [], [], 0
        for i, w in hits:  # tokens between two hits score alike: one step for all of them
            runs += [self.other * (i - at), w]
            spans += [(at, i), (i, i + 1)]
            at = i + 1
        found, total = [], 0.0
        for a, b, s in segments(runs):
            calibrated = self.rate * s - math.log(max(1, len(words)))
            if calibrated > 0:
                found.append((spans[a][0], spans[b - 1][1], s))
                total += calibrated
        return total, found

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * math.log1p(evidence) + self.offset))))


def _tail_rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The rate > 0 at which the mean of exp(rate * score) over clean tokens is 1."""
    lo, hi = 0.0, 1.0
    with np.errstate(over="ignore"):
        while (shares * np.exp(hi * scores)).sum() < 1 and hi < 64:
            hi *= 2
        for _ in range(60):
            mid = (lo + hi) / 2
            lo, hi = (mid, hi) if (shares * np.exp(mid * scores)).sum() < 1 else (lo, mid)
    return hi


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-feature logistic regression with a weak prior on the slope."""
    w, a = np.zeros(2), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag([0.02, 0.001]), a.T @ (y - p) - [0.02 * w[0], 0])
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def training_rows(docs: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """(text, toxic) of at most max_documents labelled documents whose id's CRC-32 modulo 3 is not 1.

    Which ones is settled by a hash of the id. Equal texts count once.
    """
    ids = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1)
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")  # its size has a bound
    return rows.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.max("toxic").alias("toxic"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_tokens: int = 50_000,
    prior: float = 0.1,
    z: float = 3.0,
) -> ToxicityModel:
    """Learn token weights from labelled documents.

    A token's weight is the log-odds of its document frequency in toxic
    against clean documents; a Dirichlet prior that adds `prior` times its
    overall count to both sides pulls rare tokens to 0. Tokens whose log-odds
    are z standard errors above 0 keep their weight, the max_tokens most
    significant at most. Without labels of both kinds
    every text scores the same.
    """
    rows = staged(training_rows(docs, labels, max_documents))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, toxic in zip(b.column(0), b.column(1), strict=True):
                words = set(tokens(text.as_py()))
                words = sorted(words | set(map(stem, words)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.binary()), pa.array([toxic.as_py()] * len(words), pa.int32())], ["token", "toxic"]
                )

    counts = rows.mapInArrow(each, "token binary, toxic int").groupBy("token").agg(
        F.sum("toxic").cast("double").alias("bad"), F.count("toxic").cast("double").alias("all")
    )
    counts = staged(counts)
    bad_n, all_n = counts.agg(F.sum("bad"), F.sum("all")).first()
    docs_n, docs_bad = rows.agg(F.count("toxic"), F.sum("toxic")).first()
    if not docs_bad or docs_bad == docs_n or not bad_n or bad_n == all_n:
        return ToxicityModel({}, -1.0, 1.0, 0.0, -2.0 if not docs_bad else 2.0)
    alpha, prior_n = F.col("all") * prior, all_n * prior
    bad, good = F.col("bad") + alpha, F.col("all") - F.col("bad") + alpha
    odds = F.log(bad / (bad_n + prior_n - bad)) - F.log(good / (all_n - bad_n + prior_n - good))
    kept = (
        counts.select("token", "all", "bad", odds.alias("w"), (odds / F.sqrt(1 / bad + 1 / good)).alias("z"))
        .where(F.col("z") > z)
        .orderBy(F.desc("z"), "token").limit(max_tokens).collect()
    )
    weights = {bytes(r.token): float(r.w) for r in kept}
    clean = np.array([r["all"] - r.bad for r in kept] + [0.0]) / (all_n - bad_n)
    scores = np.array([*weights.values(), 0.0])
    other = -max(0.02, 2 * float((clean * scores).sum()))  # clean text drifts down
    scores[-1], clean[-1] = other, 1 - clean.sum()
    model = ToxicityModel(weights, other, min(2.0, _tail_rate(scores, clean)), 0.0, 0.0)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [model.evidence(t.as_py())[0] for t in b.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), b.column(1)], ["x", "toxic"])

    seen = np.array(rows.mapInArrow(evidence, "x double, toxic int").collect(), dtype=float).reshape(-1, 2)
    model.slope, model.offset = _logistic(np.log1p(seen[:, 0]), seen[:, 1])
    return model


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted, segments) per row of docs.

    held_out: the CRC-32 of doc_id modulo 3 is 1, so that its label was not
    learnt from. segments: start, end (in tokens) and score of each passage
    found. Null and empty texts get the score of a text without any passage.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in batches:
            found = [m.evidence(t.as_py()) for t in b.column(1)]
            scores = pa.array([m.score(x) for x, _ in found], pa.float64())
            spans = pa.array([[{"start": s, "end": e, "score": w} for s, e, w in f] for _, f in found], kind)
            yield pa.RecordBatch.from_arrays([b.column(0), scores, spans], ["doc_id", "score", "segments"])

    out = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id bigint, score double, segments array<struct<start: bigint, end: bigint, score: double>>"
    )
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return out.select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "segments"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs without the rows whose text scores 0.7 or more; all columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in batches:
            yield b.filter(pa.array([m.score(m.evidence(t.as_py())[0]) < 0.7 for t in b.column(at)], pa.bool_()))

    return docs.mapInArrow(each, docs.schema)
