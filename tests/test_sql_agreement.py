"""Jobs against the same results stated in SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from carelift.plans import features, quality

CASES = [
    (features.claims_dedup, features.CLAIMS_DEDUP_SQL),
    (features.code_hierarchy, features.CODE_HIERARCHY_SQL),
    (features.night_sessions, features.NIGHT_SESSIONS_SQL),
    (features.app_summary, features.APP_SUMMARY_SQL),
    (features.claims_summary, features.CLAIMS_SUMMARY_SQL),
    (quality.cohort_overlap, quality.COHORT_OVERLAP_SQL),
    (quality.key_coverage, quality.KEY_COVERAGE_SQL),
    (quality.stratified_holdout, quality.STRATIFIED_HOLDOUT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _sorted(rows):
    def key(t):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=key)


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    want = _sorted(_duck(folder).execute(sql).fetchall())
    got = _sorted(job(spark, folder).collect())
    assert got == want
