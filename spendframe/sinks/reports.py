"""Report writers: headed CSV files in report order, and per-group fan-out.

Reports are aggregated tables, so a single ordered CSV file per report is
cheap; per-group tables are one partitioned write, never a loop over groups.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendframe.functions.text import group_slug

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "encoding": "UTF-8",
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's outputs in storage that all executors share.

    It lies under the checkpoint folder, or in the warehouse where none is set.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base, "spendframe-jobs", f"{name}-{uuid.uuid4().hex}")


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as one headed CSV in its current order, replacing earlier output.

    The report's global sort is kept: coalescing sorted partitions into one
    concatenates them in order.
    """
    report.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_rows(rows: DataFrame, path: str) -> None:
    """Write row-level results as headed CSV files, as many as there are tasks; names follow the order."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, columns: list[str], empty_is_null: bool = True) -> DataFrame:
    """Read a written report back as text columns.

    Spark's CSV reader cannot tell a quoted empty text from an empty field;
    for reports without nulls, empty_is_null=False reads both as ''.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    options = dict(CSV_OPTIONS)
    if not empty_is_null:
        options["nullValue"] = "\u0000"
    return spark.read.options(**options).schema(schema).csv(path)


def write_by_group(detail: DataFrame, summary: DataFrame, path: str, by=()) -> None:
    """Write each group's detail and category summary tables under the group's slug.

    One partitioned write per table. The group column stays in the files, so
    groups whose names share a slug keep their rows apart. Rows keep the order
    of the reports, with totals last; a large group is spread over several
    files in that order. detail comes from group_detail with keep_order.
    by: columns of both tables, such as a run, that get a folder level of their own.
    """
    subtotal = F.col("category") == F.lit("__GROUP_SUBTOTAL__")
    order = {
        "detail": ["_is_total", "_order", "file_id", "line_no"],
        "category_summary": [F.coalesce(subtotal, F.lit(False)), F.desc("total_amount"), F.asc_nulls_last("category")],
    }
    for name, table in (("detail", detail), ("category_summary", summary)):
        out = table.filter(F.col("category_group").isNotNull()).withColumn(
            "group_slug", group_slug("category_group")
        )
        keys = [*by, "group_slug", "category_group", *order[name]]
        if by:
            # a small table can still make very many files, so it is shared out by their number, not its size
            parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        else:
            out = out.orderBy(*keys)
        out.drop("_is_total", "_order").write.mode("overwrite") \
            .options(**CSV_OPTIONS).partitionBy(*by, "group_slug").csv(os.path.join(path, name))


def write_per_run(report: DataFrame, path: str) -> None:
    """Write a report that is ordered by run_id first as headed CSV, one folder per run."""
    report.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("run_id").csv(path)


def deliver(spark: SparkSession, staged: str, reports: list[str], folders: dict[int, str]) -> None:
    """Move every run's part of each report, <staged>/<report>/run_id=<run>, to <its folder>/<report>.

    Files keep their contents and change their names only, so the cost doesn't
    depend on the size of the reports. Never replaces anything: a report that
    already lies in the folder is an error.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for report in reports:
        for part in files.listStatus(hadoop.Path(os.path.join(staged, report))):
            name, _, run = part.getPath().getName().partition("=")
            if name != "run_id":
                continue
            target = hadoop.Path(os.path.join(folders[int(run)], report))
            if files.exists(target):
                raise FileExistsError(target.toString())
            files.mkdirs(target.getParent())
            if not files.rename(part.getPath(), target):
                raise OSError(f"could not move {part.getPath().toString()} to {target.toString()}")


def group_table_counts(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Per group: its slug, detail rows (without the total row) and categories (without the subtotal)."""
    d = detail.filter(F.col("file_id").isNotNull()).groupBy("category_group").agg(
        F.count(F.lit(1)).alias("detail_rows"))
    s = summary.filter(F.col("category") != F.lit("__GROUP_SUBTOTAL__")).groupBy("category_group").agg(
        F.count(F.lit(1)).alias("summary_rows"))
    out = d.join(s, "category_group", "full").filter(F.col("category_group").isNotNull())
    return out.select(
        group_slug("category_group").alias("group_slug"), "category_group",
        F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
        F.coalesce("summary_rows", F.lit(0)).cast("bigint").alias("summary_rows"),
    ).orderBy("group_slug", "category_group")
