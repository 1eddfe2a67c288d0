"""Uploaded exports: discovery, rejects, dialect detection and parsing round trips."""

import csv
import datetime as dt

import pytest

from spendframe.plans import runs as RN

LISTING_SCHEMA = "file_id bigint, owner_id bigint, path string, length bigint, modified_at timestamp_ntz, content binary"

# Invented statement lines, written out in several dialects below.
ROWS = [("01/03/2024", "STARBUCKS #12", "-4.50"), ("01/09/2024", 'ACME "BIG" STORE; LTD', "-5.25"),
        ("01/12/2024", "CAFÉ LUNCH\nSECOND LINE", "(82.10)")]


def render(delimiter=",", line_end="\n", encoding="utf-8", bom=False, header=True, title=False):
    def q(cell):
        return '"' + cell.replace('"', '""') + '"'
    lines = []
    if title:
        lines.append("Table 1")
    if header:
        lines.append(delimiter.join(["Posted  Date", "Description", "Amount"]))
    for row in ROWS:
        lines.append(delimiter.join(q(c) for c in row))
    text = line_end.join(lines) + line_end
    data = text.encode(encoding)
    return (b"\xef\xbb\xbf" if bom else b"") + data


VARIANTS = {
    "comma": render(), "semicolon": render(delimiter=";"), "tab": render(delimiter="\t"),
    "pipe": render(delimiter="|"), "crlf": render(line_end="\r\n"), "cr": render(line_end="\r"),
    "bom": render(bom=True), "macroman": render(encoding="mac_roman"), "title": render(title=True),
}


def listing(spark, files):
    rows = [(i + 1, 1, path, len(data) if data is not None else 0, dt.datetime(2024, 3, 1), data)
            for i, (path, data) in enumerate(files)]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def brute_force_discover(requests, paths):
    out = {}
    for run_id, args in requests.items():
        seen, ordered = set(), []
        for arg in sorted(args):
            p = args[arg]
            folder = p.rstrip("/")
            below = sorted(x for x in paths if x.startswith(folder + "/"))
            for x in (below or [p]):
                base = x.rsplit("/", 1)[-1].strip().lower()
                if not base.endswith(".csv") or "expenses_outputs" in x.split("/")[:-1] or x in seen:
                    continue
                seen.add(x)
                ordered.append(x)
        out[run_id] = ordered
    return out


def test_each_run_finds_full_reports_in_its_folder(spark, tmp_path):
    """Made-up runs: one names its output folder, one names only an input folder, one has no input."""
    lst = listing(spark, [
        ("/up/a/x.csv", b"Date,Posted Date,Description,Debit\n1/2/2024,1/2/2024,STARBUCKS,4\n1/3/2024,2/3/2024,ODD SHOP,6\n"),
        ("/up/b/1/y.csv", b"Posted Date,Description,Debit\n1/5/2024,STARBUCKS,1\n"),
        ("/up/b/2/z.csv", b"Posted Date,Description,Debit\n1/6/2024,ODD SHOP,2\n")])
    schema = "run_id bigint, arg_no int, owner_id bigint, input_path string, output_dir string, requested_at timestamp_ntz"
    when = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame(
        [(1, 1, 1, "/up/a/x.csv", "/out/../mine", when), (1, 2, 1, "/up/b/1", "/out/../mine", when),
         (2, 1, 2, "/up/b/1/y.csv", None, when), (2, 2, 2, "/up/b/2/z.csv", None, when),
         (3, 1, 3, "/up/none", "/out", when)], schema)
    RN.run_request_job(lst, requests, str(tmp_path / "job"), str(tmp_path / "users"))

    def report(folder, name):
        found = sorted(p for p in folder.glob(f"{name}/**/*.csv"))
        return [row for p in found for row in csv.DictReader(p.open(newline=""))]

    first, = (tmp_path / "users/out/mine/expenses_outputs").iterdir()
    second, = (tmp_path / "users/up/b/expenses_outputs").iterdir()
    assert first.name.startswith("run_1_") and second.name.startswith("run_2_")
    assert [(r["description"], r["count"], float(r["total_amount"])) for r in report(first, "summary_expenses")] == [
        ("STARBUCKS", "2", -5.0), ("ODD SHOP", "1", -6.0), ("__TOTAL__", "3", -11.0)]
    assert [(r["row_index"], r["matched_keyword"]) for r in report(first, "category_rule_matches")] == [
        ("0", "STARBUCKS"), ("2", "STARBUCKS")]
    assert [(r["row_index"], r["description"]) for r in report(second, "category_rule_misses")] == [("1", "ODD SHOP")]
    assert {r["category"]: (r["rule_hits"], r["total_rows"], r["rule_coverage_pct"])
            for r in report(second, "category_rule_summary")}["Coffee"] == ("1", "2", "50.0")
    assert [(r["month"], float(r["abs_total"])) for r in report(first, "monthly_categorygroup_matrix")] == [
        ("2024-01", 5.0), ("2024-01", 0.0), ("2024-02", 0.0), ("2024-02", 6.0)]
    assert [(r["description"], float(r["signed_amount"])) for r in report(second, "grouped_tables/detail")
            if r["category_group"] == "Uncategorized"] == [("ODD SHOP", -2.0), ("__GROUP_TOTAL__", -2.0)]
    assert [r["category"] for r in report(first, "grouped_tables/category_summary/group_slug=Uncategorized")] == [
        "Uncategorized", "__GROUP_SUBTOTAL__"]
    manifest = {r["run_id"]: r["folder"] for r in report(tmp_path / "job", "manifest")}
    assert manifest == {"1": str(first), "2": str(second), "3": ""}


def test_runs_without_spending_get_a_zero_total(spark, tmp_path):
    """Made-up runs: one with spending, one whose only line is money received."""
    lst = listing(spark, [("/up/a/x.csv", b"Date,Description,Debit\n1/2/2024,SHOP,4\n"),
                          ("/up/b/y.csv", b"Date,Description,Credit\n1/2/2024,PAY,9\n")])
    schema = "run_id bigint, arg_no int, owner_id bigint, input_path string, output_dir string, requested_at timestamp_ntz"
    when = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame([(1, 1, 1, "/up/a", None, when), (2, 1, 1, "/up/b", None, when)], schema)
    rows = RN.run_request_job(lst, requests, str(tmp_path)).filter("description = '__TOTAL__'").collect()
    assert {r.run_id: (r["count"], float(r.total_amount)) for r in rows} == {1: (1, -4.0), 2: (0, 0.0)}
