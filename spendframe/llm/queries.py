"""Corpus jobs over the tables of a folder, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendframe.llm import (
    decontaminate, filter_audit, fingerprints, mixing, page_text, sanitise, shingle_groups, simhash, substrings, token_shards,
    toxicity, whitening,
)
from spendframe.llm.common import read_documents


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50k byte-level vocabulary in a folder of tokenizer files, TOKENIZER_DIR unless given."""
    return token_shards.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that stand earlier in the corpus are gone."""
    kept = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return substrings.remove_repeats(read_documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", kept)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy and of its neighbour."""
    return fingerprints.fingerprint_documents(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data or terms that give it away."""
    return sanitise.span_report(sanitise.find_personal_data(read_documents(spark, data_dir)))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.page_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token sequences at their slots in the training order."""
    return token_shards.training_order(token_shards.token_sequences(read_documents(spark, data_dir), vocabulary()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labelled documents that aren't held out."""
    docs = read_documents(spark, data_dir)
    return toxicity.toxicity(docs, toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their overlaps."""
    return decontaminate.contamination(
        read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources shrink and small ones grow, in random order."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes from each source, in every order of the filters."""
    return filter_audit.filter_interactions(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the components that explain most of their variance, scaled to equal variance."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    rows = vectors.select("vec_id", whitening.grid_steps(F.col("embedding")).alias("x"))
    return whitening.whiten(rows).select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of word shingles and the group of documents that share nearly all of theirs."""
    return shingle_groups.linked_documents(read_documents(spark, data_dir))
