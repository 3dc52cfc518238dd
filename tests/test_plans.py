"""Physical plans stay inside the JVM and never pair rows without a key: no Python UDF
evaluation, no Cartesian product, no nested-loop join, in any report or feed."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetlens.plans import jobs
from tests.test_odd_rows import JOBS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_operators(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, op


def test_filters_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(jobs.form_completions(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(period_start,2024-03-02)" in text
    assert "StringStartsWith(metric,enketo:)" in text and "StringContains(metric,:add:)" in text
    assert "ReadSchema: struct<partner_name:string,period_start:date,metric:string,count:bigint,sum:double>" in text
    text = plan_text(jobs.tasks_by_state(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<partner_name:string,doc:string>" in text
    assert "BroadcastHashJoin LeftSemi" in text
