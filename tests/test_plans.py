"""Tests for the stored output and rerun behaviour of the batch pipelines."""

from __future__ import annotations

import logging

import pytest
from tests.support import (
    assert_matches_sql,
)
from tillwise.plans.report_job import run_business_reports


def test_report_job_is_idempotent(spark, tmp_path, awkward_shop):
    run_business_reports(spark, awkward_shop, str(tmp_path))
    rerun_df = run_business_reports(spark, awkward_shop, str(tmp_path))
    assert_matches_sql(rerun_df, "run_business_reports", awkward_shop)
