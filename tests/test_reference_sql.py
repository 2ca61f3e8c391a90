"""Spark jobs against independent DuckDB statements over the sf0.01 tables."""

import pytest

from tests.compare import differences, duckdb_rows, spark_rows
from trialframe.plans import current, history, landing
from trialframe.plans.reference_sql import REFERENCE_SQL

MODULES = [current, history, landing]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    ours = spark_rows(df)
    theirs = duckdb_rows(sf001, REFERENCE_SQL[name], df.columns)
    only_ours, only_theirs = differences(ours, theirs)
    assert not only_ours and not only_theirs, (only_ours, only_theirs)
    assert len(ours) == len(theirs)


def test_odd_tables_match_too(spark, data_root):
    folder = f"{data_root}/odd"
    for name in ["current_studies", "silver_studies", "load_outcomes", "scan_pages", "imaging_usage", "check_bronze"]:
        df = job(name)(spark, folder)
        only_ours, only_theirs = differences(spark_rows(df), duckdb_rows(folder, REFERENCE_SQL[name], df.columns))
        assert not only_ours and not only_theirs, (name, only_ours, only_theirs)
