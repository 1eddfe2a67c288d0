"""Document fingerprints: bottom-k sketches of shingle hashes, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.llm.common import WORD_GAP, previous_ids

#: Hashes run from 0 to here.
HASH_RANGE = 2.0**63


def shingle_hashes(text: Column, shingle: int = 5) -> Column:
    """Array of the hashes of a text's word shingles; a shorter text is one shingle, one without words none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")
    each = F.transform(words, lambda w: F.xxhash64(w))

    def hashes(h: Column) -> Column:
        # the shingle's hash comes from its words' hashes, read side by side from shifted copies
        shifted = [F.slice(h, i + 1, F.greatest(F.size(h) - shingle + 1, F.lit(0))) for i in range(shingle)]
        rows = F.arrays_zip(*[s.alias(f"w{i}") for i, s in enumerate(shifted)])
        full = F.transform(rows, lambda r: F.shiftrightunsigned(F.xxhash64(r), 1))
        return F.when(F.size(h) >= shingle, full).when(F.size(h) > 0, F.array(F.shiftrightunsigned(F.xxhash64(h), 1))).otherwise(
            F.array().cast("array<bigint>")
        )

    return F.element_at(F.transform(F.array(each), hashes), 1)


def smallest(hashes: Column, k: int) -> Column:
    """The k smallest different values in order.

    A long array is first cut to values below a bound that 4k or so of them
    should meet; if fewer than k different ones do, the whole array is sorted.
    """

    def pick(h: Column) -> Column:
        whole = F.slice(F.sort_array(F.array_distinct(h)), 1, k)
        bound = (F.lit(HASH_RANGE * 4 * k) / F.size(h)).cast("bigint")
        few = F.transform(
            F.array(F.array_distinct(F.filter(h, lambda x: x < bound))),
            lambda f: F.when(F.size(f) >= k, F.slice(F.sort_array(f), 1, k)),
        )
        return F.when(F.size(h) > 8 * k, F.coalesce(F.element_at(few, 1), whole)).otherwise(whole)

    return F.element_at(F.transform(F.array(hashes), pick), 1)


def sketch(text: Column, k: int = 128, shingle: int = 5) -> Column:
    """A text's fingerprint: the k smallest hashes of its shingles. Equal texts have equal fingerprints."""
    return smallest(shingle_hashes(text, shingle), k)


def merge(a: Column, b: Column, k: int = 128) -> Column:
    """Sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 if neither has any."""
    both = F.size(F.array_intersect(merge(a, b, k), F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / F.size(merge(a, b, k)))


def distinct_shingles(a: Column, k: int = 128) -> Column:
    """Estimated number of different shingles; exact below k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * F.lit(HASH_RANGE) / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of a's shingles that b has; 1 if a has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """Hexadecimal hashes, joined by commas."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), ",")


def fingerprint_documents(docs: DataFrame, k: int = 128, shingle: int = 5) -> DataFrame:
    """Fingerprints of each text and of an edited form, with their likeness.

    The edited form ends in the beginning of the next document, in descending
    order of doc_id: the last third of its characters give way to as many
    first ones of that document, which are fewer if it is shorter. The last
    document is followed by the first. near_edited and near_next are the
    resemblance to the edited text and to the next document. A null text is
    empty. Rows without doc_id are left out of the order and out of the
    result; of rows that repeat a doc_id, one text is the next document.
    """
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = previous_ids(rows)
    need = rows.select("doc_id", F.floor(F.length("text") / 3).cast("int").alias("_need")).groupBy("doc_id").agg(F.max("_need").alias("_need"))
    before = order.join(need, "doc_id").select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("_for"), "_need")
    # texts are dealt by doc_id once, for both joins; only the characters that are needed move on
    sent = rows.join(before, "doc_id").select(
        F.col("_for").alias("doc_id"),
        F.substring("text", F.lit(1), F.col("_need")).alias("_next"),
        sketch(F.col("text"), k, shingle).alias("_next_print"),
    ).dropDuplicates(["doc_id"])
    n = F.length("text")
    edited = F.concat(
        F.substring("text", F.lit(1), n - F.floor(n / 3).cast("int")),
        F.substring("_next", F.lit(1), F.floor(n / 3).cast("int")),
    )
    out = rows.join(sent, "doc_id").withColumn("_edited", edited)
    out = out.withColumn("_print", sketch(F.col("text"), k, shingle)).withColumn("_edited_print", sketch(F.col("_edited"), k, shingle))
    own, other, following = F.col("_print"), F.col("_edited_print"), F.col("_next_print")
    return out.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"),
        as_text(other).alias("edited_fingerprint"),
        resemblance(own, other, k).alias("near_edited"),
        resemblance(own, following, k).alias("near_next"),
        containment(own, other, k).alias("contained_in_edited"),
        distinct_shingles(own, k).alias("distinct_shingles"),
    )
