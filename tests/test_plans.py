"""Plan checks: the transaction path stays in the JVM and never funnels into one partition."""

import re

from spendframe.operators import audit as AU
from spendframe.operators import reports as R
from spendframe.operators.lines import distinct_lines
from spendframe.plans import batch
from spendframe.plans import ledger as LG
from spendframe.sinks import reports as K
from spendframe.sources.tables import read_table

from helpers import staged_rows


def plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def ledger_of(spark, data_dir):
    return LG.expense_ledger(read_table(spark, data_dir, "staged_rows"))


def test_ledger_has_no_python_and_pushes_filters(spark, sf_small):
    df = ledger_of(spark, sf_small)
    text = plan_text(df)
    assert "EvalPython" not in text and "MapInPandas" not in text and "FlatMapGroupsInPandas" not in text
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(file_id)" in formatted


def shuffled_columns(df):
    """Columns that each shuffle of a plan moves."""
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    # the plan is printed as it was first and as it ran, so one shuffle can stand in it more than once
    return set(re.findall(r"\) Exchange\s+Input \[\d+\]: \[([^\]]*)\]", text))


def test_ledger_shuffles_whole_lines_once(spark, sf_small):
    """One shuffle carries merchant texts, and none carries cells that the ledger doesn't show."""
    shuffles = shuffled_columns(ledger_of(spark, sf_small))
    assert len([columns for columns in shuffles if "raw_description#" in columns]) == 1
    assert not [columns for columns in shuffles if re.search(r"\b(memo|payee|details|check_number)#", columns)]


def test_scan_tasks_do_not_gather_lines(spark, sf_small):
    """Copies of lines are dropped after the shuffle; a table of all lines in a scan task would grow with its split."""
    staged = read_table(spark, sf_small, "staged_rows")
    for lines in (distinct_lines(staged), LG.landed_lines(staged).lines):
        assert re.search(r"Exchange hashpartitioning\(file_id#\d+L?, line_no#\d+L?, \d+\), REPARTITION_BY_COL", plan_text(lines))


def test_row_positions_do_not_use_a_single_partition(spark, sf_small):
    """Numbered rows come from a checkpoint of a sort; only its per-partition counts meet in one task."""
    text = plan_text(AU.index_expenses(ledger_of(spark, sf_small)))
    assert "Exchange SinglePartition" not in text.split("Window [sum(_n#")[0]
    assert "ExistingRDD" in text


def test_filters_on_labels_do_not_repeat_the_rules(spark):
    """A filter on a label must not run the keyword rules again on the way to the input."""
    ledger = LG.expense_ledger(staged_rows(spark, {(1, "/a", "x"): [{"description": "Shilts", "amount": "-2"}]}))

    def mentions(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("SHILTS")

    for condition in ("matched_category is not null", "category = 'Rent'", "category_group is not null"):
        assert mentions(ledger.filter(condition)) == mentions(ledger) > 0
        assert ledger.filter(condition).count() == 1


def test_labelling_is_compiled_to_machine_code(spark):
    """The JVM only ever interprets methods above 8,000 bytes, which makes every row several times as slow."""
    staged = staged_rows(spark, {(1, "/a", "x"): [{"description": "Starbucks", "amount": "-2"}]})
    ledger = LG.expense_ledger(staged)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        code = [df._jdf.queryExecution().explainString(mode) for df in (ledger, R.monthly_totals(ledger))]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [[int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", c)] for c in code]
    assert all(sizes) and max(map(max, sizes)) < 8000


def test_group_detail_labels_rows_once(spark, sf_small):
    """Totals, sort order and result all read rows that are labelled already."""
    assert "SHILTS" not in batch.group_detail(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()


def test_tables_of_many_runs_are_written_by_many_tasks(spark, tmp_path):
    """A few rows per run and group make a file each, so their number decides, not their size."""
    rows = spark.range(40).selectExpr(
        "id as run_id", "'Rent' as category_group", "id as file_id", "id as line_no", "'x' as description",
        "'Rent' as category", "cast(-1 as decimal(18,4)) as signed_amount")
    detail = R.group_detail(rows, order_col=None, keep_order=True, by=["run_id"])
    K.write_by_group(detail, R.group_category_summary(rows, by=["run_id"]), str(tmp_path), ["run_id"])
    for table in ("detail", "category_summary"):
        assert len({f.name[:10] for f in (tmp_path / table).glob("run_id=*/*/part-*.csv")}) > 1
