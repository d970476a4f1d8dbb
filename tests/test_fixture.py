"""Golden results on the hand-made edge-case tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.operators.cleaning import build_silver
from leadflow.operators.goals import build_daily_goals
from leadflow.operators.metrics import delivery_metrics
from leadflow.operators.ranking import stage_counts, top_k
from leadflow.schema import GOLD_COLUMNS
from tests.compare import normalized
from tests.fixtures import (
    EXPECTED_TOP_HAND_RAISE,
    EXPECTED_TOP_PAIRS,
    FUNNEL_CSV,
    expected_gold,
    raw_funnel_df,
    raw_metas_df,
)


@pytest.fixture(scope="module")
def silver(spark):
    return build_silver(raw_funnel_df(spark, FUNNEL_CSV)).cache()


def test_silver_keeps_expected_leads(silver):
    ids = sorted(r.lead_id for r in silver.collect())
    assert ids == ["L01", "L02", "L05", "L06", "L07", "L09", "L10", "L11", "L12"]


def test_silver_values(silver):
    rows = {r.lead_id: r for r in silver.collect()}
    assert rows["L01"].campaign_last_touch == "c1"  # newest record wins
    assert rows["L02"].lead_created_at == dt.datetime(2024, 2, 5, 23, 30)  # UTC-3 local day is the 5th
    assert rows["L02"].converted_to_mql is False and rows["L02"].converted_to_sal is True
    assert rows["L06"].lead_created_at.month == 1 and rows["L06"].lead_created_month == dt.date(2024, 2, 1)
    assert rows["L07"].lead_created_at is None
    assert rows["L09"].country is None  # 'NA' is a missing-value token


def test_gold_matches_golden_rows(spark, silver):
    gold = delivery_metrics(silver, build_daily_goals(raw_metas_df(spark)))
    assert gold.columns == list(GOLD_COLUMNS)
    assert normalized(r for r in gold.collect()) == normalized(expected_gold())


def test_top_pairs_in_order(silver):
    counts = stage_counts(silver, ["campaign_last_touch", "icp_score"], distinct=True)
    top = top_k(counts, "total_leads", 5, tiebreak=("campaign_last_touch", "icp_score"))
    assert [tuple(r) for r in top.collect()] == EXPECTED_TOP_PAIRS


def test_top_hand_raise_in_order(silver):
    hr = silver.where(F.col("lead_type") == "HR").groupBy("campaign_last_touch").agg(
        F.count(F.lit(1)).alias("total_leads_hr"))
    top = top_k(hr, "total_leads_hr", 5, tiebreak=("campaign_last_touch",))
    assert [tuple(r) for r in top.collect()] == EXPECTED_TOP_HAND_RAISE


def test_distinct_and_plain_counts_agree(silver):
    by = ["campaign_last_touch", "icp_score"]
    a = normalized(stage_counts(silver, by, distinct=True).collect())
    b = normalized(stage_counts(silver, by, distinct=False).collect())
    assert a == b
