"""Rule audit tables: row positions, matches, misses, hits and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendframe.functions.rules import DEFAULT_RULES, KeywordRules
from spendframe.operators.joins import join_side

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's spark.checkpoint.dir, or the warehouse where none is set: both are shared."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")


def with_row_index(df: DataFrame, order_cols, name: str = "row_index", within=()) -> DataFrame:
    """Dense 0-based position of every row in the given order, computed in parallel.

    within: columns whose every value starts its own numbering; they lead the order.
    A range-partitioned sort spreads even one huge file over many tasks; each
    row takes its number inside its sorted partition, and per-partition
    counts (one small row per partition) give the offsets. The sorted,
    numbered rows are checkpointed first so both passes see the same
    partitions even if executors are lost: pass keys, not whole rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    numbered = df.orderBy(*within, *order_cols).withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    # one row per partition of the sort: small, so it is broadcast
    out = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, (F.coalesce("_offset", F.lit(0)) + local).cast("bigint")).drop("_part", "_offset", "_mid")
    if not within:
        return out
    first = out.groupBy(*within).agg(F.min(name).alias("_first"))
    return join_side(out, first, list(within)).withColumn(name, F.col(name) - F.col("_first")).drop("_first")


def source_path():
    """Path of a row's source file, the first key of the file order."""
    return F.concat(F.col("source_dir"), F.lit("/"), F.col("source_file"))


def expense_positions(ledger: DataFrame, by=()) -> DataFrame:
    """Key and row_index of every ledger row: file order (path, then file_id), then line order.

    by: columns that each start their own numbering, such as a run.
    """
    keys = ledger.select(*by, "file_id", "line_no", source_path().alias("_path"))
    return with_row_index(keys, ["_path", "file_id", "line_no"], within=by).drop("_path")


def index_expenses(ledger: DataFrame, by=()) -> DataFrame:
    """Ledger rows with row_index.

    The ledger is read twice, once for its keys alone, so pass a written table.
    """
    return join_side(ledger, expense_positions(ledger, by), [*by, "file_id", "line_no"])


def rule_matches(indexed: DataFrame, by=()) -> DataFrame:
    """Rows a keyword rule matched, with the matched text and the final group."""
    return indexed.filter(F.col("matched_category").isNotNull()).select(
        *by, "source_dir", "source_file", "row_index", "description", "matched_category",
        "matched_keyword", F.col("category_group").alias("final_category"),
    )


def rule_misses(indexed: DataFrame, by=()) -> DataFrame:
    """Rows no keyword matched, with their bank category, final group and why."""
    return indexed.filter(F.col("matched_category").isNull()).select(
        *by, "source_dir", "source_file", "row_index", F.coalesce("description", F.lit("")).alias("description"),
        "existing_category", F.col("category_group").alias("final_category"),
        F.when(F.coalesce("description", F.lit("")) == "", F.lit("empty_description"))
        .otherwise(F.lit("no_keyword_match")).alias("reason"),
    )


def rule_table(spark: SparkSession, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """(priority, category) of a rule set, from configuration."""
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(rules.category_names())], "priority int, category string"
    )


def rule_hits(ledger: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """Rows matched per rule category, every category listed (0 when unused), in rule order."""
    hits = ledger.filter(F.col("matched_category").isNotNull()).groupBy(
        F.col("matched_category").alias("category")
    ).agg(F.count(F.lit(1)).alias("rule_hits"))
    return rule_table(ledger.sparkSession, rules).join(F.broadcast(hits), "category", "left").select(
        "priority", "category", F.coalesce("rule_hits", F.lit(0)).cast("bigint").alias("rule_hits")
    ).orderBy("priority")


def rule_coverage(ledger: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """rule_hits plus the expense row count and the share any rule matched, in percent."""
    per_label = ledger.groupBy("matched_category").agg(F.count(F.lit(1)).alias("n"))
    return rule_coverage_from_counts(per_label, rules)


def rule_coverage_per(ledger: DataFrame, owners: DataFrame, by, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """rule_coverage for every row of `owners` (the columns `by`, such as a run), zeros where it has no rows."""
    per_label = ledger.groupBy(*by, F.col("matched_category").alias("category")).agg(F.count(F.lit(1)).alias("n"))
    totals = per_label.groupBy(*by).agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(F.col("category").isNotNull(), F.col("n"))).alias("matched"))
    listed = F.array(*[F.struct(F.lit(i + 1).alias("priority"), F.lit(c).alias("category"))
                       for i, c in enumerate(rules.category_names())])
    rows = owners.select(*by, F.inline(listed)).join(per_label, [*by, "category"], "left").join(totals, list(by), "left")
    return rows.orderBy(*by, "priority").select(*by, "category", *_coverage_columns())


def _coverage_columns() -> list:
    total = F.coalesce("total_rows", F.lit(0)).cast("bigint")
    pct = F.when(total == 0, F.lit(0.0)).otherwise(
        F.bround(F.coalesce("matched", F.lit(0)) / total * 100.0, 2)
    )
    return [F.coalesce("n", F.lit(0)).cast("bigint").alias("rule_hits"), total.alias("total_rows"),
            pct.cast("double").alias("rule_coverage_pct")]


def rule_coverage_from_counts(per_label: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """rule_coverage from row counts per matched_category (null for no match)."""
    per_label = per_label.select(F.col("matched_category").alias("category"), "n")
    # One row per rule category plus the no-match row (null category, kept by
    # the full join): a tiny table, so totals come from a window over all of it.
    joined = rule_table(per_label.sparkSession, rules).join(F.broadcast(per_label), "category", "full")
    whole = Window.partitionBy()
    joined = joined.select(
        "priority", "category", "n",
        F.sum("n").over(whole).alias("total_rows"),
        F.sum(F.when(F.col("category").isNotNull(), F.col("n"))).over(whole).alias("matched"),
    )
    return joined.filter(F.col("priority").isNotNull()).select("category", *_coverage_columns(), "priority").orderBy("priority").drop("priority")
