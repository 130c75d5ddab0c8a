"""Physical plans stay in the JVM and never pair every row with every row."""

import pytest

from pulsegrid.plans import batch

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
PLANS = [name for name in batch.__all__ if name != "stored_view"]


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_no_cartesian_or_python_node(spark, data_root, name):
    df = getattr(batch, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [w for w in FORBIDDEN if w in plan] == []


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = batch.throughput_alarms(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(metric_name" in plan
    assert "ReadSchema: struct<stream_name:string,metric_name:string,ts:timestamp,value:double>" in plan
