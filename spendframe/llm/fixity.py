"""Fixity audit of web archives: hash trees over records, compared from the roots down."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.llm.common import staged

#: Bytes of an archive that a lowest branch covers, and branches under each higher one.
LEAF_BYTES, FANOUT = 1 << 16, 16


def archive_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """(archive, offset, page_id, record): pages as WARC response records at their places in archive files.

    An archive holds the pages of per_archive consecutive ids. Pages without
    id go to archive -1 by url; a null url or html is empty.
    """
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    rows = pages.select(
        F.coalesce(F.floor(F.col("page_id") / per_archive), F.lit(-1)).alias("archive"),
        "page_id", F.concat(head, html, F.lit("\r\n\r\n")).cast("binary").alias("record"), url.alias("_url"),
    )
    order = Window.partitionBy("archive").orderBy("page_id", "_url").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(order), F.lit(0))
    return rows.withColumn("offset", offset.cast("bigint")).select("archive", "offset", "page_id", "record")


def record_digests(records: DataFrame) -> DataFrame:
    """(archive, offset, page_id, digest) of each record; a null record has the digest of nothing."""
    digest = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    return records.where("archive IS NOT NULL AND offset IS NOT NULL").select("archive", "offset", "page_id", digest.alias("digest"))


def _branch(of: DataFrame, size: int) -> DataFrame:
    """Digest of each `size` places of an archive: the hash of what lies there, in order."""
    at = F.floor(F.col("place") / size)
    inside = F.sort_array(F.collect_list(F.struct("place", "digest")))
    text = F.array_join(F.transform(inside, lambda x: F.concat_ws(":", x["place"], x["digest"])), ",")
    return of.groupBy("archive", at.alias("at")).agg(F.sha2(text.cast("binary"), 256).alias("digest"))


def hash_tree(digests: DataFrame, levels: int) -> DataFrame:
    """(archive, level, at, digest): level 0 covers LEAF_BYTES each, the next FANOUT times as much, the last a whole archive.

    A branch gathers the digests of one range of offsets, so its size has a
    bound however large the archive is, and a lost or added record changes
    the branches above it alone.
    """
    rows = _branch(digests.select("archive", F.col("offset").alias("place"), "digest"), LEAF_BYTES)
    tree = [rows]
    for _ in range(levels - 1):
        rows = _branch(rows.withColumnRenamed("at", "place"), FANOUT)
        tree.append(rows)
    return reduce(DataFrame.union, [t.select("archive", F.lit(i).alias("level"), "at", "digest") for i, t in enumerate(tree)])


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(archive, offset, page_id, damage, expected, found): records in which a replica differs.

    damage is `changed`, `missing` (in the replica) or `extra`. Both sides'
    archives are compared by their root digests; only below a branch that
    differs are the branches of the next level compared, and only records of
    differing lowest branches one by one. Several records at one place of an
    archive are compared as one. Records without archive or offset have no
    place and are left out. The result is empty if all roots agree.
    """

    def digests(records: DataFrame) -> DataFrame:
        same_place = record_digests(records).groupBy("archive", "offset").agg(
            F.min("page_id").alias("page_id"), F.array_join(F.sort_array(F.collect_list("digest")), "+").alias("digest")
        )
        return staged(same_place)

    sides = [digests(original), digests(replica)]
    furthest = max(s.agg(F.max("offset")).first()[0] or 0 for s in sides)
    levels = 1
    while furthest // LEAF_BYTES >= FANOUT ** (levels - 1):
        levels += 1
    trees = [staged(hash_tree(s, levels)) for s in sides]

    def differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        b = b.select(*keys, F.col("digest").alias("other"))
        return a.select(*keys, "digest").join(b, keys, "full").where("NOT digest <=> other")

    bad = None
    for level in reversed(range(levels)):
        now = [t.where(F.col("level") == level).drop("level") for t in trees]
        if bad is not None:
            below = bad.select("archive", F.col("at").alias("_up"))
            now = [t.withColumn("_up", F.floor(F.col("at") / FANOUT)).join(below, ["archive", "_up"], "left_semi") for t in now]
        bad = staged(differing(*now, ["archive", "at"]).select("archive", "at"))
    records = [s.withColumn("at", F.floor(F.col("offset") / LEAF_BYTES)).join(bad, ["archive", "at"], "left_semi") for s in sides]
    a, b = records[0], records[1].select("archive", "offset", F.col("page_id").alias("_page"), F.col("digest").alias("found"))
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return a.join(b, ["archive", "offset"], "full").where("NOT digest <=> found").select(
        "archive", "offset", F.coalesce("page_id", "_page").alias("page_id"), damage.alias("damage"), F.col("digest").alias("expected"), "found"
    )
