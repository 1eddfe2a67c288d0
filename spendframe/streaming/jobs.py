"""Structured Streaming jobs over landing rows.

Landed rows are read as a file stream in landing order; every micro-batch
takes what has arrived since the last one, so that a backlog costs few Spark
jobs, and is added to the ledger state with foreachBatch (see state.py). Stream
progress lives in the query's checkpoint folder; a micro-batch has its own
part of the state, so one that is replayed after a failure leaves the same
state. Late rows simply add to their month's totals: no watermark ever drops
them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spendframe.operators import lines as L
from spendframe.plans.incremental import landed_within, waiting_days
from spendframe.streaming.state import IncrementalLedger

# A history is landed in about this many parts, or in more where they would be too large.
ARRIVALS = 4


def run_stream(spark: SparkSession, landing: str, schema, root: str,
               partials=("summary", "monthly", "sources", "rules"), after_batch=None) -> IncrementalLedger:
    """Consume all new files of the landing folder into the ledger state under root, as one micro-batch.

    The copies of a line must arrive together. after_batch, if given, is called
    with the state after every micro-batch.
    """
    state = IncrementalLedger(spark, os.path.join(root, "state"), partials=partials)
    stream = spark.readStream.schema(schema).parquet(landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)
        if after_batch is not None:
            after_batch(state)

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state


def _streamed(staged: DataFrame, root: str, partials, after_batch=None) -> IncrementalLedger:
    """Land the rows in landing order, some days at a time, and let the stream go on after each arrival."""
    spark = staged.sparkSession
    staged = L.with_data_columns(staged)
    landing = os.path.join(root, "landing")
    arrivals = [staged.filter(landed_within(days)) for days in waiting_days(staged, parts=ARRIVALS)]
    for rows in arrivals or [staged.limit(0)]:  # a landing folder must exist to be watched
        # dealt out by file, so that an arrival is read by many tasks, however few the history is stored for
        rows.repartition("file_id").write.mode("append").parquet(landing)
        state = run_stream(spark, landing, staged.schema, root, partials, after_batch)
    return state


def stream_expense_ledger(staged: DataFrame, root: str) -> DataFrame:
    ledger = _streamed(staged, root, ()).ledger()
    return ledger.select("file_id", "line_no", "source_dir", "source_file", "signed_amount",
                         "description_clean", "category", "category_group")


def stream_spend_summary(staged: DataFrame, root: str) -> DataFrame:
    """The summary table under root, replaced after every micro-batch."""
    table = os.path.join(root, "spend_summary")

    def update(state: IncrementalLedger) -> None:
        state.spend_summary().write.mode("overwrite").parquet(table)

    state = _streamed(staged, root, ("summary",), update)
    update(state)  # an input without rows has its zero total too
    return staged.sparkSession.read.parquet(table)


def stream_monthly_totals(staged: DataFrame, root: str) -> DataFrame:
    return _streamed(staged, root, ("monthly",)).monthly_totals()


def stream_source_totals(staged: DataFrame, root: str) -> DataFrame:
    return _streamed(staged, root, ("sources",)).source_totals()


def stream_rule_coverage(staged: DataFrame, root: str) -> DataFrame:
    return _streamed(staged, root, ("rules",)).rule_coverage()
