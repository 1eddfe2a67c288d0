"""Helpers shared by the corpus operators: staging, words, components, neighbours."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Java pattern of the white space that separates words.
WORD_GAP = r"[\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """Folder that all executors share: spark.checkpoint.dir, else one in the warehouse."""
    return spark.conf.get("spark.checkpoint.dir", None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staged"
    )


def staged(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage: later steps survive lost executors without redoing this
    one, and a table that is used twice is computed once.
    """
    path = f"{shared_folder(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_bytes: int = 32 << 20) -> DataFrame:
    """A written table, marked to be sent to every task if its content has most_bytes at most."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of undirected edges (a, b); component: its smallest node.

    Alternates two star steps: each node's larger neighbours, then each node
    itself with its smaller neighbours, link to the smallest node seen from
    it. Long chains halve in every round, so the number of rounds grows with
    the logarithm of the largest component. A node's neighbours are never
    gathered: minima are aggregated and joined back.
    """
    links = staged(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = _digest(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = staged(large)
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = staged(small.union(low.select("u", F.col("m").alias("v"))).distinct())
        now = _digest(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _digest(links: DataFrame) -> tuple:
    h = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("u"), F.bit_xor(h), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)))).first())


def previous_ids(ids: DataFrame, block: int = 4096) -> DataFrame:
    """(doc_id, next_id): the next smaller id of each distinct id; the smallest is followed by the largest.

    Ids are compared inside blocks of neighbouring values; only one row per
    block takes part in the search across blocks.
    """
    ids = ids.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn(
        "_b", F.floor(F.col("doc_id") / block)
    )
    inside = ids.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("_b").orderBy(F.desc("doc_id"))))
    blocks = ids.groupBy("_b").agg(F.max("doc_id").alias("_top"))
    order = Window.orderBy(F.desc("_b"))
    blocks = blocks.select(
        "_b", F.coalesce(F.lead("_top").over(order), F.first("_top").over(order)).alias("_below")
    )
    return inside.join(blocks, "_b").select("doc_id", F.coalesce("next_id", "_below").alias("next_id"))
