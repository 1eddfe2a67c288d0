"""Incrementally maintained ledger state, shared by the resumable batch jobs
and the streaming jobs.

A source's sign convention depends on all of its lines, so a new file can
turn a source's earlier income into spending, and the other way round. To
keep earlier batches untouched even then, nothing is stored under one
convention only. Each batch adds:

* entries/   its labelled lines, one row per convention under which the line
  is spending, with the amount it has there (most lines have one or two);
* evidence/  per source, what the batch's lines say about the convention;
* partial_<name>/  totals of the entries per source, convention and report key.

Readers add up the evidence, which settles each source's convention, and keep
the entries or totals that belong to it. A batch costs as much as its own
lines, however long the history is.

Every table has one folder per batch, and a batch overwrites its own folders
only, so replaying it after a failure gives the same state. Copies of a line
have its landing time, so they arrive in one batch and collapse there.
As no batch needs another one's rows, many waiting batches can be added by the
same Spark jobs; each still has its own part of every table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendframe.functions.rules import DEFAULT_GROUPS, DEFAULT_RULES, GroupMap, KeywordRules
from spendframe.functions.text import built_once
from spendframe.operators import audit as AU
from spendframe.operators import reports as R
from spendframe.operators.joins import join_side
from spendframe.operators.lines import SOURCE_KEY
from spendframe.operators.signs import SPENDING_MODES, merge_evidence, signed_amount, with_mode
from spendframe.plans import ledger as LG

# Report keys of the partial totals kept beside source and convention.
PARTIALS = {
    "summary": ["category_group", "category", "description_clean"],
    "monthly": ["month", "category_group"],
    "sources": [],
    "rules": ["matched_category"],
}

# Names a row's batch; every table is partitioned by it.
BATCH = "_batch"

ENTRY_SCHEMA = f"{LG.LEDGER_SCHEMA}, mode string"
EVIDENCE_SCHEMA = ("source_dir string, source_file string, has_debit boolean, has_amount boolean, "
                   "has_credit boolean, neg bigint, pos bigint")


def _partial_schema(name: str) -> str:
    keys = ", ".join(f"{c} string" for c in [*SOURCE_KEY, "mode", *PARTIALS[name]])
    return f"{keys}, rows bigint, total_amount decimal(28,4)"


@built_once
def _spending_options() -> Column:
    options = F.array(*[F.struct(F.lit(m).alias("mode"), signed_amount(F.lit(m)).alias("signed_amount"))
                        for m in SPENDING_MODES])
    return F.filter(options, lambda o: o["signed_amount"] < 0)


def spending_entries(lines: DataFrame) -> DataFrame:
    """One row per line and convention under which the line is spending."""
    return lines.select("*", F.inline(_spending_options()))


class IncrementalLedger:
    """Ledger state under `root` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str, partials=tuple(PARTIALS),
                 rules: KeywordRules = DEFAULT_RULES, groups: GroupMap = DEFAULT_GROUPS):
        self.spark = spark
        self.root = root
        self.partials = list(partials)
        self.rules = rules
        self.groups = groups
        self.last_batch = None  # readers leave out later batches, which may be unfinished

    def _read(self, name: str, schema: str) -> DataFrame:
        path = os.path.join(self.root, name)
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hadoop_path):  # nothing has landed yet
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(path)
        return rows if self.last_batch is None else rows.filter(F.col(BATCH) <= F.lit(self.last_batch))

    def _write(self, df: DataFrame, name: str, batch_id) -> str:
        folder = os.path.join(self.root, name, f"{BATCH}={batch_id}")
        df.write.mode("overwrite").parquet(folder)
        return folder

    def apply(self, batch: DataFrame, batch_id) -> None:
        """Add a batch of landed rows, or replace the batch of the same id."""
        landed = LG.landed_lines(batch)
        entries = LG.label_lines(spending_entries(LG.with_cells(landed, LG.LEDGER_CELLS).lines), self.rules, self.groups)
        written = self._write(entries.select(*LG.LEDGER_COLUMNS, "mode"), "entries", batch_id)
        self._write(LG.evidence_of(landed), "evidence", batch_id)
        landed.facts.unpersist()

        fresh = self.spark.read.schema(ENTRY_SCHEMA).parquet(written)
        for name in self.partials:
            self._write(self._partial(fresh, name), f"partial_{name}", batch_id)

    def apply_each(self, rows: DataFrame, batches: list) -> None:
        """Add many batches of landed rows at once, or replace those of the same ids.

        The column _batch of the rows holds their batch's id, one of batches.
        """
        landed = LG.landed_lines(rows, group_cols=[BATCH])
        entries = LG.label_lines(spending_entries(LG.with_cells(landed, LG.LEDGER_CELLS).lines), self.rules, self.groups)
        self._write_each(entries.select(BATCH, *LG.LEDGER_COLUMNS, "mode"), "entries")
        self._write_each(LG.evidence_of(landed), "evidence")
        landed.facts.unpersist()

        fresh = self.spark.read.schema(ENTRY_SCHEMA).parquet(os.path.join(self.root, "entries")) \
            .filter(F.col(BATCH).between(F.lit(min(batches)), F.lit(max(batches))))
        for name in self.partials:
            self._write_each(self._partial(fresh, name, [BATCH]), f"partial_{name}")

    def _write_each(self, df: DataFrame, name: str) -> None:
        # a batch's rows come together in few files, and a large batch is shared out among tasks
        df.hint("rebalance", BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(BATCH).parquet(os.path.join(self.root, name))

    @staticmethod
    def _partial(entries: DataFrame, name: str, more_keys=()) -> DataFrame:
        rows = entries.withColumn("month", R.month_of())
        rows = rows.filter(F.col("month").isNotNull()) if name == "monthly" else rows
        return rows.groupBy(*more_keys, *SOURCE_KEY, "mode", *PARTIALS[name]).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("signed_amount").alias("total_amount"))

    def conventions(self) -> DataFrame:
        """Each source's sign convention after all batches so far."""
        return with_mode(merge_evidence(self._read("evidence", EVIDENCE_SCHEMA))).select(*SOURCE_KEY, "mode")

    def _settled(self, rows: DataFrame) -> DataFrame:
        return join_side(rows, self.conventions(), [*SOURCE_KEY, "mode"])

    def ledger(self) -> DataFrame:
        return self._settled(self._read("entries", ENTRY_SCHEMA)).select(*LG.LEDGER_COLUMNS)

    def totals(self, name: str) -> DataFrame:
        """Rows and total amount per report key (and source, for "sources")."""
        keys = PARTIALS[name] or SOURCE_KEY
        return self._settled(self._read(f"partial_{name}", _partial_schema(name))).groupBy(*keys).agg(
            F.sum("rows").alias("rows"), F.sum("total_amount").cast(R.TOTAL_TYPE).alias("total_amount"))

    # ---- reports from the partial totals

    def spend_summary(self) -> DataFrame:
        totals = self.totals("summary")
        detail = totals.select("category_group", "category", F.col("description_clean").alias("description"),
                               F.col("rows").alias("count"), "total_amount")
        total = totals.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("count"),
                           R.money_sum("total_amount").alias("total_amount")).select(
            F.lit(R.ALL).alias("category_group"), F.lit(R.ALL).alias("category"),
            F.lit(R.TOTAL).alias("description"), "count", "total_amount")
        return detail.unionByName(total)

    def monthly_totals(self) -> DataFrame:
        return self.totals("monthly").select("month", "category_group", "total_amount")

    def monthly_changes(self) -> DataFrame:
        """Per batch, the monthly totals after it of all cells that it touched; null where no rows are left.

        A batch touches the cells of its own lines and, where it turns a
        source's convention, those of the source's earlier lines.
        """
        by_batch = Window.partitionBy(*SOURCE_KEY).orderBy(BATCH)
        so_far = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        known = self._read("evidence", f"{EVIDENCE_SCHEMA}, {BATCH} date").select(
            *SOURCE_KEY, BATCH, *[F.max(c).over(so_far).alias(c) for c in ["has_debit", "has_amount", "has_credit"]],
            *[F.sum(c).over(so_far).alias(c) for c in ["neg", "pos"]])
        turns = with_mode(known).withColumn("before", F.lag("mode").over(by_batch)) \
            .filter(~F.col("mode").eqNullSafe(F.col("before")))
        held = turns.select(*SOURCE_KEY, "mode", F.col(BATCH).alias("since"), F.lead(BATCH).over(by_batch).alias("until"))

        # totals count from their batch, or a later turn to their convention, until the next turn
        totals = join_side(self._read("partial_monthly", f"{_partial_schema('monthly')}, {BATCH} date"), held,
                           [*SOURCE_KEY, "mode"]).filter(F.col("until").isNull() | (F.col(BATCH) < F.col("until")))
        steps = F.array(
            F.struct(F.greatest(BATCH, "since").alias(BATCH), F.col("rows").alias("rows"), F.col("total_amount").alias("total")),
            F.struct(F.col("until").alias(BATCH), (-F.col("rows")).alias("rows"), (-F.col("total_amount")).alias("total")))
        cell = ["month", "category_group"]
        changes = totals.select(*cell, F.inline(steps)).filter(F.col(BATCH).isNotNull()) \
            .groupBy(BATCH, *cell).agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        after = Window.partitionBy(*cell).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return changes.select(BATCH, *cell, F.when(F.sum("rows").over(after) > 0, F.sum("total").over(after))
                              .cast(R.TOTAL_TYPE).alias("total_amount"))

    def source_totals(self) -> DataFrame:
        return self.totals("sources")

    def rule_coverage(self) -> DataFrame:
        per_label = self.totals("rules").select("matched_category", F.col("rows").alias("n"))
        return AU.rule_coverage_from_counts(per_label, self.rules)
