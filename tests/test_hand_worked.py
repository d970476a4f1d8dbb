"""Jobs over stored tables, against rows worked out by hand from the made-up edge-case records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.plans import delivery, gold, reports
from leadflow.sources.store import session_store
from tests.compare import normalized
from tests.fixtures import EXPECTED_TOP_HAND_RAISE, EXPECTED_TOP_PAIRS, FUNNEL_CSV, expected_gold, raw_funnel_df, raw_metas_df

PAIRS = EXPECTED_TOP_PAIRS + [(None, "C", 1, 0, 0)]
GOALS = [
    (dt.date(2024, 2, 1), "acme", "A", 300.0, 60.0, 0.0), (dt.date(2024, 2, 1), "acme", "B", None, 0.0, 0.0),
    (dt.date(2024, 2, 15), "acme", "C", 90.0, 0.0, 0.0), (dt.date(2024, 2, 1), "acme", None, 30.0, 0.0, 0.0),
    (dt.date(2024, 2, 1), "globex", "A", 30.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bronze"))
    raw_funnel_df(spark, FUNNEL_CSV).write.parquet(f"{folder}/raw_funnel.parquet")
    raw_metas_df(spark).write.parquet(f"{folder}/raw_metas.parquet")
    return folder


def test_campaign_reports(spark, tables):
    rows = lambda job: [tuple(r) for r in job(spark, tables).collect()]
    assert normalized(rows(reports.campaign_icp_stage_counts)) == normalized(PAIRS)
    for job in (reports.top_campaigns_by_leads, reports.top_campaigns_by_mql, reports.top_campaigns_by_sal):
        assert rows(job) == EXPECTED_TOP_PAIRS
    assert rows(reports.top_hand_raise_campaigns) == EXPECTED_TOP_HAND_RAISE
    assert normalized(rows(reports.top_campaigns_per_icp)) == normalized([(icp, campaign, *n) for campaign, icp, *n in PAIRS])
    assert normalized(rows(reports.campaign_conversion_summary)) == normalized(
        [("c1", 5, 1, 2, 0.2, 2.0), ("c2", 2, 1, 1, 0.5, 1.0), ("c3", 1, 0, 0, 0.0, None), (None, 1, 0, 0, 0.0, None)]
    )


def test_goals(spark, tables):
    assert normalized(gold.goal_pivot(spark, tables).collect()) == normalized(GOALS)
    daily = [(*row, *(None if amount is None else amount / 30 for amount in row[3:])) for row in GOALS]
    assert normalized(gold.goals(spark, tables).collect()) == normalized(daily)


def test_stored_and_exported_gold(spark, tables):
    for job in (gold.delivery_metrics_gold, gold.funnel_refresh_gated, delivery.delivery_csv_export_sorted, delivery.delivery_metrics_partitioned_write):
        assert normalized(job(spark, tables).collect()) == normalized(expected_gold())


def test_backfill_of_one_month_keeps_the_others(spark, tables, tmp_path):
    gold.funnel_refresh_gated(spark, tables).count()
    # The records change everywhere, but only February is asked for.
    changed = spark.read.parquet(f"{tables}/raw_funnel.parquet").withColumn("country", F.lit("PT"))
    changed.write.parquet(f"{tmp_path}/raw_funnel.parquet")
    raw_metas_df(spark).write.parquet(f"{tmp_path}/raw_metas.parquet")
    month = dt.date(2024, 2, 1)
    new = delivery.delivery_metrics_month_backfill(spark, str(tmp_path), month).collect()
    assert {r.country for r in new} == {"PT"} and {r.referencia_mes for r in new} == {month}
    stored = session_store(spark).read(delivery.GOLD_TABLE).select(*new[0].__fields__)
    others = stored.where(~F.col("referencia_mes").eqNullSafe(F.lit(month))).collect()
    assert normalized(others) == normalized(row for row in expected_gold() if row[1] != month)
