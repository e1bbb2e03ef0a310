"""Physical-plan checks: filters and projections reach the scan, no Python UDFs run, and no window
over order-level data collapses to a single partition."""

import os

import pytest

from latetrack.plans import  reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_pruning_reach_the_scan(spark, data_root):
    df = reports.late_rate_by_state(spark, os.path.join(data_root, "sf0.001"))
    physical = _plan(df)
    assert "EqualTo(order_status,delivered)" in physical
    assert "customer_zip_code_prefix" not in physical and "customer_city" not in physical


@pytest.mark.parametrize("job", [
                                 
                                 
                                 reports.sla_summary])
def test_no_python_udf_and_no_single_partition_window(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    text = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
    df.collect()
    assert not _window_over_single_partition(df._jdf.queryExecution().executedPlan().toString())


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def _window_over_single_partition(plan: str) -> bool:
    """True when a Window operator sits above an Exchange SinglePartition with no aggregate between.

    A single-partition exchange under a global aggregate only moves one partial row per task,
    so it is allowed; under a window it would put every row in one task.
    """
    lines = [ln for ln in plan.splitlines() if ln.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = _depth(line)
        for above in reversed(lines[:i]):
            if _depth(above) >= depth:
                continue
            depth = _depth(above)
            name = above.strip(" :+-")
            if name.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject",
                                "CollectLimit", "GlobalLimit")):
                break
            if name.startswith("Window"):
                return True
    return False


def test_single_partition_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy("id")))
    df.collect()
    assert _window_over_single_partition(df._jdf.queryExecution().executedPlan().toString())
