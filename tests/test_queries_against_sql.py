"""Tests that each job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import inspect

import pytest

from counterweight.queries import (
    blends,
    blends_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    rules,
    rules_sql,
    splits,
    splits_sql,
    stacks,
    stacks_sql,
    streams,
    streams_sql,
    tracking,
    tracking_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_MODULES = {
    blends: blends_sql,
    deliveries: deliveries_sql,
    evaluation: evaluation_sql,
    preparation: preparation_sql,
    profiling: profiling_sql,
    rules: rules_sql,
    splits: splits_sql,
    stacks: stacks_sql,
    streams: streams_sql,
    tracking: tracking_sql,
}

parametrize_sql_jobs = pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(job, getattr(sql_module, name.upper()), id=name)
        for job_module, sql_module in SQL_MODULES.items()
        for name, job in inspect.getmembers(job_module, inspect.isfunction)
        if not name.startswith("_") and hasattr(sql_module, name.upper())
    ],
)


@parametrize_sql_jobs
def test_job_matches_sql_on_typical_data(spark, medium_data, job, sql):
    assert_same_rows(job(spark, medium_data), run_sql(sql, medium_data))


@parametrize_sql_jobs
def test_job_matches_sql_on_edge_case_data(
    spark, awkward_data, as_if_large, configure, job, sql
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    assert_same_rows(job(spark, awkward_data), run_sql(sql, awkward_data))
