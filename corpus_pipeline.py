"""From raw documents to token shards: filter, de-duplicate, decontaminate, mix, tokenise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendframe.llm import decontaminate, mixing, simhash, token_shards, toxicity
from spendframe.llm.common import read_documents, staged
from spendframe.llm.queries import vocabulary


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out by their source's target weight."""
    return mixing.mix_sources(docs, copy_column=None)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences at their slots in the training order."""
    return token_shards.training_order(token_shards.token_sequences(docs, vocabulary()))


STAGES = [
    ("toxicity", keep_clean),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_untested),
    ("source mixing", mix),
    ("token shards", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
