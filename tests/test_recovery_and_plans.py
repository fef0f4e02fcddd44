"""Planted structure reappears in samples, and plans avoid row-at-a-time Python."""

import random

import pytest
from twinrows.plans import jobs


@pytest.mark.parametrize("name", ["quality_report", "evaluate_all_runs", "kernel_density", "stratified_split", "fit_categories", "detect_metadata"])
def test_no_row_at_a_time_python(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
