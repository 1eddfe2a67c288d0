"""Shared test helpers: building landed rows and comparing result sets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd

from spendframe.operators.lines import DATA_COLUMNS

STAGED_SCHEMA = (
    "file_id bigint, line_no bigint, owner_id bigint, source_dir string, source_file string, "
    "landed_at timestamp_ntz, " + ", ".join(f"{c} string" for c in DATA_COLUMNS)
)


def staged_rows(spark, files):
    """Landed rows from {(file_id, source_dir, source_file): [dict of cells, ...]}.

    Lines belong to owner 1 and landed on 2024-03-01 unless their cells say otherwise.
    """
    rows = []
    for (file_id, source_dir, source_file), lines in files.items():
        for i, cells in enumerate(lines):
            rows.append((file_id, i + 1, cells.get("owner_id", 1), source_dir, source_file,
                         cells.get("landed_at", dt.datetime(2024, 3, 1)),
                         *[cells.get(c) for c in DATA_COLUMNS]))
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else f"{v:.6f}"
    if isinstance(v, Decimal):
        return f"{v:.4f}"
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return str(v.tolist())
    if isinstance(v, (list, tuple)):
        return str(list(v))
    return str(v)


def normalized(df: pd.DataFrame, columns=None) -> pd.DataFrame:
    df = df[list(columns)] if columns is not None else df
    out = df.astype(object).copy()
    for c in out.columns:
        out[c] = out[c].map(_cell)
    return out.sort_values(list(out.columns), na_position="last").reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    a = normalized(got)
    b = normalized(expected, got.columns)
    assert a.shape == b.shape, (a.shape, b.shape)
    diff = a.merge(b, how="outer", indicator=True)
    bad = diff[diff["_merge"] != "both"]
    assert bad.empty, bad.head(20).to_string()
