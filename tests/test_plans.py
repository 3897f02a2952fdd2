"""Physical plans keep the shape the scale design relies on."""

from __future__ import annotations

from strata.plans import layers, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_star_schema_has_no_single_task_exchange_and_no_python(spark, small_dir):
    for job in (layers.gold_fact_sales, layers.gold_dim_customers, layers.gold_dim_products):
        plan = _plan(job(spark, small_dir))
        assert "SinglePartition" not in plan, job.__name__
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_fact_broadcasts_small_dimensions(spark, small_dir):
    fact = layers.gold_fact_sales(spark, small_dir)
    fact.collect()
    plan = _plan(fact)
    assert plan.count("BroadcastHashJoin") >= 2 and "CartesianProduct" not in plan


def test_latest_record_uses_partial_group_limit(spark, small_dir):
    df = layers.silver_customers(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_top_customers_cut_before_the_global_rank(spark, small_dir):
    plan = _plan(reports.top_customers(spark, small_dir))
    assert "WindowGroupLimit" in plan
