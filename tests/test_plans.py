"""Plan shape: filters and column pruning reach the Parquet scan; no Python outside the
binary-delivery readers; metadata joins are broadcast."""

from __future__ import annotations

import os

from feedlake.operators import views


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_pruning(spark, sf001):
    plan = views.latest_version_view(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert schema and all("remarks" not in ln and "cust_nm" not in ln for ln in schema)
