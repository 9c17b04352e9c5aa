"""Plan shape of every batch job: no per-row Python and no nested-loop or cartesian join. (A
global aggregate such as the last day of the data still ends in one partition, after a partial
aggregate has reduced every input partition to one row.)"""

from __future__ import annotations

import inspect
import os

import pytest

from ledgerline.plans import batch

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]
INPUTS = {"order_feed", "price_feed", "position_feed", "orders", "ticks",
          "published_positions", "legs", "subaccount_key", "timed_ticks"}
JOBS = sorted(name for name, f in inspect.getmembers(batch, inspect.isfunction)
              if f.__module__ == batch.__name__ and not name.startswith("_")
              and name not in INPUTS)


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_forbidden_operator(spark, data_dir, name):
    df = getattr(batch, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_holdings_at_the_days_end_parse_orders_once(spark, data_dir):
    assert "variant" not in plan_of(batch.end_of_day_holdings(spark, os.path.join(data_dir, "sf0.001")))


def test_limit_crossings_parse_orders_once(spark, data_dir, monkeypatch):
    found = []
    monkeypatch.setattr(batch, "stored", lambda df, name: found.append(plan_of(df)) or df)
    batch.intraday_exposure_limits(spark, os.path.join(data_dir, "sf0.001"))
    assert len(found) == 1 and "variant" not in found[0]
