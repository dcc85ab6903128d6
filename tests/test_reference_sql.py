"""Spark jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from promolens.plans import features as feat
from promolens.plans import profiling as prof
from promolens.plans import sources as src

TABLES = ["pos_week", "src_shard", "pos_restate", "segment_map"]

CASES = {
    "time_coverage": (prof.time_coverage, prof.TIME_COVERAGE_SQL),
    "duplicate_rows": (prof.duplicate_rows, prof.DUPLICATE_ROWS_SQL),
    "zero_sales_profile": (prof.zero_sales_profile, prof.ZERO_SALES_PROFILE_SQL),
    "weekly_sales": (prof.weekly_sales, prof.WEEKLY_SALES_SQL),
    "shard_manifest": (src.shard_manifest, src.SHARD_MANIFEST_SQL),
    "eligible_skus": (feat.eligible_skus, feat.ELIGIBLE_SKUS_SQL),
}
# Results that do not depend on which copy of a repeated key is kept.
COPY_INDEPENDENT = ["duplicate_rows", "shard_manifest", "eligible_skus"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(v.item() if hasattr(v, "item") else v) for v in rec))
    return sorted(out, key=repr)


def _duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _compare(spark, data_dir, name):
    job, sql = CASES[name]
    got = job(spark, data_dir).toPandas()
    want = _duck(data_dir, sql)
    assert sorted(got.columns) == sorted(want.columns)
    cols = list(want.columns)
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", COPY_INDEPENDENT)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _compare(spark, odd_dir, name)
