"""Jobs that start from uploaded export files: run requests in, reports out.

A run request names folders and files; discovery expands them, unreadable
or missing files become rejects, and the rest are profiled and parsed per
file into rows shaped like landed statement rows. Several runs are handled
in one pass: rows carry their run_id, sign conventions are decided per run
and source, and every report is one Spark job over all runs. The finished
reports are then moved to the folder each run asked for.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.functions.text import strip_ws
from spendframe.operators import audit as AU
from spendframe.operators import reports as R
from spendframe.plans import jobs as J
from spendframe.plans import ledger as LG
from spendframe.sinks import reports as K
from spendframe.sources import csv_files as C
from spendframe.sources import listing as LS


def load_with_rejects(listing: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine the paths that cannot be loaded, and record the runs that fail for want of input.

    Writes the tables rejects (run_id, path, reason) and failed_runs (run_id)
    under out_dir and returns the written rejects.
    """
    return _write_rejects(LS.discover_files(requests, listing), listing, requests, out_dir)


def _write_rejects(discovered: DataFrame, listing: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    rejects_path = os.path.join(out_dir, "rejects")
    LS.load_rejects(discovered, listing).write.mode("overwrite").parquet(rejects_path)
    rejects = listing.sparkSession.read.parquet(rejects_path)
    LS.runs_without_input(requests, discovered, rejects).write.mode("overwrite") \
        .parquet(os.path.join(out_dir, "failed_runs"))
    return rejects


def _write_parse_failures(files: DataFrame, out_dir: str) -> None:
    failures = C.profile_files(files).filter(F.col("error").isNotNull()).select("file_id", "path", "error")
    K.write_report(failures, os.path.join(out_dir, "parse_failures"))


def expense_report_job(listing: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Every CSV input of every run, parsed once, into one ledger and every report.

    Returns the spend summary. Rejected paths and files that fail to parse are
    written beside the reports. Fails when no file gives any row.
    """
    discovered = LS.discover_files(requests, listing)
    _write_rejects(discovered, listing, requests, out_dir)
    wanted = discovered.select("path").distinct()
    files = listing.join(wanted, "path", "left_semi")
    staged = C.scan_csv(files)
    table_path = os.path.join(out_dir, "landed")
    staged.write.mode("overwrite").parquet(table_path)
    staged = listing.sparkSession.read.parquet(table_path)
    _write_parse_failures(files, out_dir)
    if staged.isEmpty():
        raise ValueError("no requested file could be loaded")
    return J.landed_report_job(staged, os.path.join(out_dir, "reports"))


def run_folders(requests: DataFrame, discovered: DataFrame) -> DataFrame:
    """Folder that each run's reports belong in (run_id, owner_id, output_dir).

    The folder it asked for; else the folder it names, if that is its only
    argument; else the deepest folder above all its inputs. Null for a run
    that asked for none and has no inputs.
    """
    parts = discovered.select("run_id", F.split(LS.source_dir(), "/").alias("parts"))
    # what the first and the last path in sort order share, all paths between them share too
    above = parts.groupBy("run_id").agg(F.min("parts").alias("lo"), F.max("parts").alias("hi")).select(
        "run_id", F.expr("""array_join(slice(lo, 1, cast(coalesce(
            nullif(array_position(zip_with(lo, hi, (x, y) -> x <=> y), false), 0) - 1, size(lo)) as int)), '/')
        """).alias("above"))
    asked = requests.groupBy("run_id").agg(
        F.min("owner_id").alias("owner_id"), F.min("output_dir").alias("asked"),
        F.countDistinct("arg_no").alias("args"), F.min(F.regexp_replace("input_path", "/+$", "")).alias("named"))
    is_folder = (F.col("args") == 1) & F.startswith(F.concat("above", F.lit("/")), F.concat("named", F.lit("/")))
    return asked.join(above, "run_id", "left").select(
        "run_id", "owner_id", F.coalesce("asked", F.when(is_folder, F.col("named")), "above").alias("output_dir"))


def run_request_job(listing: DataFrame, requests: DataFrame, out_dir: str, output_root: str | None = None) -> DataFrame:
    """Execute every run request and put its full reports into the folder it asked for.

    Requested folders are paths below output_root (<out_dir>/outputs unless
    given), which must be on the same file system as out_dir. A run's reports
    lie in <folder>/expenses_outputs/run_<run_id>_<start time>: summary, tables
    per group, monthly totals and matrix, source totals and rule audits; a
    report without rows is left out. The manifest under out_dir is written last
    and names every run's folder (null for runs that failed for want of input).
    Returns the per-run spend summaries.
    """
    spark = listing.sparkSession
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    discovered = LS.discover_files(requests, listing)
    rejects = _write_rejects(discovered, listing, requests, out_dir)

    loadable = discovered.join(rejects, ["run_id", "path"], "left_anti")
    members = loadable.join(listing.select("path", "file_id"), "path").select("run_id", "file_id").distinct()
    files = listing.join(members.select("file_id").distinct(), "file_id", "left_semi")
    _write_parse_failures(files, out_dir)
    parsed_path = os.path.join(out_dir, "landed")
    C.scan_csv(files).write.mode("overwrite").parquet(parsed_path)
    staged = spark.read.parquet(parsed_path).join(members, "file_id")

    rows = LG.expense_rows(staged, group_cols=["run_id"], cells=["description"])
    ledger_path = os.path.join(out_dir, "ledger")
    rows.withColumn("detail_description", strip_ws("description_cell")) \
        .select("run_id", *J.LEDGER_TABLE_COLUMNS).write.mode("overwrite").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)

    runs = members.select("run_id").distinct()
    summary = run_summaries(ledger, runs)
    staged_reports = os.path.join(out_dir, "staged_reports")
    names = _write_run_reports(ledger, runs, summary, staged_reports)

    root = output_root or os.path.join(out_dir, "outputs")
    folder = F.concat_ws("/", F.lit(root.rstrip("/")), F.array_join(F.filter(
        F.split("output_dir", "/"), lambda p: ~p.isin("", ".", "..")), "/"),  # never above the root
        F.lit(LS.REPORT_FOLDER), F.concat(F.lit("run_"), F.col("run_id"), F.lit(f"_{started}")))
    manifest = run_folders(requests, discovered).join(runs.withColumn("loaded", F.lit(True)), "run_id", "left").select(
        "run_id", "owner_id", "output_dir", F.when(F.col("loaded"), folder).alias("folder")).orderBy("run_id")
    # one short row per run request
    K.deliver(spark, staged_reports, names, {r.run_id: r.folder for r in manifest.toLocalIterator() if r.folder})
    K.write_report(manifest, os.path.join(out_dir, "manifest"))
    return summary


def _write_run_reports(ledger: DataFrame, runs: DataFrame, summary: DataFrame, path: str) -> list[str]:
    """Write every report of all runs as <path>/<report>/run_id=<run>; returns the reports' names."""
    by = ["run_id"]
    is_total = F.coalesce(F.col("category_group") == F.lit(R.ALL), F.lit(False))
    monthly = R.monthly_totals(ledger, by=by)
    indexed = AU.index_expenses(ledger, by)
    reports = {
        "summary_expenses": summary.orderBy(
            "run_id", is_total, F.asc_nulls_last("category_group"), F.asc_nulls_last("category"),
            F.desc("total_amount"), F.asc_nulls_last("description")),
        "monthly_categorygroup_totals_long": monthly,
        "monthly_categorygroup_matrix": R.monthly_pivot(monthly, by),
        "per_source_debug": R.source_totals(ledger, by),
        "category_rule_matches": AU.rule_matches(indexed, by).orderBy("run_id", "row_index"),
        "category_rule_misses": AU.rule_misses(indexed, by).orderBy("run_id", "row_index"),
        "category_rule_summary": AU.rule_coverage_per(ledger, runs, by),
    }
    for name, report in reports.items():
        K.write_per_run(report, os.path.join(path, name))
    detail = R.group_detail(ledger.select(
        "run_id", "category_group", "file_id", "line_no", F.col("detail_description").alias("description"),
        "category", "signed_amount", AU.source_path().alias("_path"),
    ), order_col="_path", keep_order=True, by=by)
    K.write_by_group(detail, R.group_category_summary(ledger, by=by), os.path.join(path, "grouped_tables"), by)
    return [*reports, "grouped_tables/detail", "grouped_tables/category_summary"]


def run_summaries(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """spend_summary per run: rows per (run, group, category, merchant) plus each run's total
    row, which is zero for a run of `runs` (run_id) without spending."""
    amounts = [F.count(F.lit(1)).alias("count"), R.money_sum().alias("total_amount")]
    detail = ledger.groupBy("run_id", "category_group", "category", "description_clean").agg(*amounts) \
        .withColumnRenamed("description_clean", "description")
    totals = runs.join(ledger.groupBy("run_id").agg(*amounts), "run_id", "left").select(
        "run_id", F.lit(R.ALL).alias("category_group"), F.lit(R.ALL).alias("category"),
        F.lit(R.TOTAL).alias("description"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("total_amount", F.lit(0)).cast(R.TOTAL_TYPE).alias("total_amount"))
    return detail.unionByName(totals)
