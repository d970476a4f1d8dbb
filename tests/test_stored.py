"""Jobs on stored tables: reports follow stored rows, models are reused, erased leads are gone from every file."""

import pytest
from pyspark.sql import functions as F

from leadflow.operators.cleaning import build_silver
from leadflow.operators.propensity import fit, score, score_all
from leadflow.plans import stored
from leadflow.plans.gold import refresh
from leadflow.plans.silver import silver
from leadflow.sources.store import TableStore
from tests.compare import data_dir, normalized
from tests.fixtures import EXPECTED_TOP_HAND_RAISE, EXPECTED_TOP_PAIRS, FUNNEL_CSV, raw_funnel_df, raw_metas_df


def test_deliverables_follow_the_stored_rows(spark):
    store = TableStore(spark, "stored_deliverables").ensure()
    refresh(store, raw_funnel_df(spark, FUNNEL_CSV), raw_metas_df(spark))
    hand = [("hand_raise", campaign, None, n, None, None) for campaign, n in EXPECTED_TOP_HAND_RAISE]
    assert normalized(stored.deliverables(store).collect()) == normalized([("campaign_icp", *row) for row in EXPECTED_TOP_PAIRS] + hand)
    store.replace(store.read("clean_funnel").where("campaign_last_touch <> 'c1'"), "clean_funnel")
    assert {r.campaign_last_touch for r in stored.deliverables(store).collect()} == {"c2", "c3"}
    exports = spark.read.text(f"{spark.catalog.getDatabase(store.namespace).locationUri}/delivery_metrics_csv_*")
    assert exports.where("value like 'referencia_data;%'").count() == 2 and exports.count() == 2 * (1 + store.read("tb_delivery_metrics").count())


def test_stored_models_score_as_when_trained(spark, monkeypatch):
    folder = data_dir("sf0.001")
    built = []
    monkeypatch.setattr("leadflow.plans.silver.build_silver", lambda raw: built.append(raw) or build_silver(raw))
    first = stored.score_leads_with_stored_models(spark, folder).collect()
    assert len(built) == 1
    monkeypatch.setattr("leadflow.operators.propensity.fit", lambda *a: pytest.fail("trained again"))
    assert normalized(stored.score_leads_with_stored_models(spark, folder).collect()) == normalized(first)
    assert all(0 <= r.mql_probability <= 1 and 0 <= r.sal_probability <= 1 for r in first)


def test_both_scores_equal_those_of_each_model(spark):
    leads = silver(spark, data_dir("sf0.001"))
    models = {flag: fit(leads, flag) for flag in ("converted_to_mql", "converted_to_sal")}
    both = {r.lead_id: r for r in score_all({"m": models["converted_to_mql"], "s": models["converted_to_sal"]}, leads.withColumn("converted_to_mql", F.lit(True))).collect()}
    for name, flag in (("m", "converted_to_mql"), ("s", "converted_to_sal")):
        single = {r.lead_id: r.p for r in score(models[flag], leads, flag, "p").collect()}
        assert single.keys() == both.keys() and all(abs(single[i] - both[i][name]) < 1e-9 for i in single)
