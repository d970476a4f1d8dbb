"""Plan shapes: no Python in the hot path, one scan for the contract, pushed filters."""

from leadflow.plans import gold, reports, silver
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_core_jobs(spark):
    d = data_dir("sf0.001")
    for job in (silver.silver, gold.gold, reports.top_campaigns_by_leads, gold.contract_report):
        plan = _plan(job(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_contract_is_one_aggregate_over_one_scan(spark):
    plan = _plan(gold.contract_report(spark, data_dir("sf0.001")))
    assert sum(1 for line in plan.splitlines() if "FileScan parquet" in line) == 1


def test_gold_has_no_expand(spark):
    plan = _plan(gold.gold(spark, data_dir("sf0.001")))
    assert "Expand" not in plan


def test_hand_raise_filter_is_pushed_to_the_scan(spark):
    from pyspark.sql import functions as F

    from leadflow.sources import bronze

    df = bronze.raw_funnel(spark, data_dir("sf0.001")).where(F.col("lead_type") == "HR").select("id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(lead_type), EqualTo(lead_type,HR)]" in plan
    assert "ReadSchema: struct<id:string,lead_type:string>" in plan


def test_top_k_avoids_a_full_sort(spark):
    plan = _plan(reports.top_campaigns_by_leads(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
