"""Group tables, sketches, headers and months on small rows made up for the tests."""

import os

from pyspark.sql import functions as F

from spendframe.operators import approx, reports
from spendframe.sinks import reports as sinks


def test_group_tables_keep_order_and_line_breaks(spark, tmp_path):
    rows = [("Car Care", i, 1, f"line\n{i} ", "Fuel", "-1.50", f"/{9 - i}") for i in range(9)]
    ledger = spark.createDataFrame(rows, "category_group string, file_id bigint, line_no bigint, description string, category string, "
                                   "signed_amount string, _path string").withColumn("signed_amount", F.expr("cast(signed_amount as decimal(18,4))"))
    detail = reports.group_detail(ledger, order_col="_path", keep_order=True)
    sinks.write_by_group(detail, reports.group_category_summary(ledger), str(tmp_path))
    back = sinks.read_report(spark, os.path.join(tmp_path, "detail"), ["category_group", "file_id", "line_no", "description", "category", "signed_amount"])
    got = back.collect()
    assert [r.file_id for r in got] == [str(i) for i in reversed(range(9))] + [None]
    assert got[0].description == "line\n8 " and got[-1].description == "__GROUP_TOTAL__"


def test_empty_merchant_text_counts(spark):
    ledger = spark.createDataFrame([("A", ""), ("A", "x"), ("B", "y")], f"category_group string, {approx.MERCHANT_KEY} string")
    assert [tuple(r) for r in approx.approx_distinct_merchants(ledger).collect()] == [("A", 2), ("B", 1)]


def test_pivot_takes_any_number_of_months(spark):
    monthly = spark.range(3000).select(F.format_string("%04d-01", "id").alias("month"), F.lit("A").alias("category_group"),
                                       F.lit(-1).cast("decimal(28,4)").alias("total_amount"))
    assert reports.monthly_pivot(monthly).count() == 3000
