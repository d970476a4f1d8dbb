"""Approximate measures stay within their stated error; propensity scores beat chance."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from leadflow.functions.instants import to_local
from leadflow.functions.calendar import local_day
from leadflow.operators.cleaning import LEAD_UTC, require_key, with_instants
from leadflow.operators import propensity
from leadflow.plans import analytics, models
from leadflow.plans.silver import silver
from leadflow.sources import bronze
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    d = data_dir(scale)
    keyed = with_instants(require_key(bronze.raw_funnel(spark, d)))
    exact = keyed.groupBy(local_day(to_local(LEAD_UTC)).alias("lead_day")).agg(
        F.count_distinct("id").alias("exact"), F.count(F.lit(1)).alias("n"))
    got = analytics.approx_daily_distinct_leads(spark, d)
    j = got.join(exact, got["lead_day"].eqNullSafe(exact["lead_day"]))
    assert j.count() == exact.count()
    bad = j.where((F.abs(F.col("approx_distinct_ids") - F.col("exact")) > 0.05 * F.col("exact"))
                  | (F.col("records") != F.col("n")))
    assert bad.count() == 0


def test_approx_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    got = {r.account_last_touch: r for r in analytics.approx_stage_latency_quantiles(spark, d).collect()}
    from leadflow.operators.cleaning import build_silver_with_utc
    from leadflow.functions.instants import elapsed_hours

    s = build_silver_with_utc(bronze.raw_funnel(spark, d)).where(
        F.col("lead_utc").isNotNull() & F.col("mql_utc").isNotNull())
    values = {}
    for r in s.select("account_last_touch", elapsed_hours("lead_utc", "mql_utc").alias("h")).collect():
        values.setdefault(r.account_last_touch, []).append(r.h)
    for account, hs in values.items():
        hs.sort()
        n = len(hs)
        row = got[account]
        assert row.n == n
        for q, v in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            ranks = [i for i, x in enumerate(hs) if x == v]
            target = q * n
            assert ranks and min(abs(i + 1 - target) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("job,label,column,floor", [
    (models.mql_propensity_model, "converted_to_mql", "mql_probability", 0.64),
    (models.sal_propensity_model, "converted_to_sal", "sal_probability", 0.60),
])
def test_propensity_auc_on_held_out_leads(spark, job, label, column, floor):
    d = data_dir("sf0.1")
    scored = job(spark, d)
    truth = silver(spark, d).select("lead_id", F.col(label).cast("double").alias("label"))
    j = scored.join(truth, "lead_id")
    assert j.count() >= 2000
    assert j.where((F.col(column) < 0) | (F.col(column) > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="label").evaluate(j)
    assert auc >= floor
    again = propensity.score(models.load_model(spark, column), silver(spark, d), label, "again")
    assert scored.join(again, "lead_id").where(F.abs(F.col(column) - F.col("again")) < 1e-12).count() == j.count()
