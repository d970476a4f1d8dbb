"""Lead versions against separate rebuilds at many instants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.operators import history, versions as steps
from leadflow.operators.cleaning import build_silver
from leadflow.operators.versions import lead_versions, month_close
from leadflow.schema import SILVER_COLUMNS
from leadflow.sources import bronze
from tests.compare import data_dir, normalized
from tests.fixtures import CONTRACT_BREAKERS_CSV, FUNNEL_CSV, raw_funnel_df


def at(versions, instant):
    edge = history.utc_instant_literal(instant)
    return versions.where((F.col("valid_from") < edge) & (F.col("valid_to").isNull() | (F.col("valid_to") >= edge))).select(*SILVER_COLUMNS)


def test_versions_of_hand_made_leads(spark):
    # Made up: L30 is repeated, corrected, broken by its newest record, and then valid again with its old values.
    head, *_ = FUNNEL_CSV.splitlines()
    lead = "L30,2024-02-0{},{},,2024-02-01,c1,e1,acme,A,HR,BR,0,0"
    lines = [lead.format("5 12:00:00", ""), lead.format("5 12:00:00", ""), lead.format("4 12:00:00", ""), lead.format("5 12:00:00", "2024-02-06 12:00:00"),
             lead.format("6 12:00:00", "2024-02-01 12:00:00"), lead.format("6 12:00:00", "2024-02-06 12:00:00")]
    raw = raw_funnel_df(spark, "\n".join([head, *lines]) + "\n")
    start = dt.datetime(2024, 3, 1)
    rows = lead_versions(raw).orderBy("valid_from").collect()
    minute = lambda t: t and (t - start) // dt.timedelta(minutes=1)
    assert [(minute(r.valid_from), minute(r.valid_to), r.mql_created_at is None) for r in rows] == [(0, 3, True), (3, 4, False), (5, None, False)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_equal_rebuilds_at_several_instants(spark, scale):
    raw = bronze.raw_funnel(spark, data_dir(scale))
    versions = lead_versions(raw).cache()
    for instant in (dt.datetime(2019, 5, 1), dt.datetime(2022, 11, 3, 7, 30), dt.datetime(2024, 7, 1)):
        assert normalized(at(versions, instant).collect()) == normalized(build_silver(history.arrived_before(raw, instant)).collect())
    assert normalized(versions.where("valid_to is null").select(*SILVER_COLUMNS).collect()) == normalized(build_silver(raw).collect())
    edge = versions.agg(F.max("valid_to")).first()[0]  # an instant at which a version ends
    assert normalized(at(versions, edge).collect()) == normalized(build_silver(history.arrived_before(raw, edge)).collect())


def test_month_close_equals_a_rebuild_at_each_cutoff(spark):
    raw = bronze.raw_funnel(spark, data_dir("sf0.001"))
    found = {(r.referencia_mes, r.wait_days): (r.leads_then, r.mql_then, r.sal_then) for r in month_close(lead_versions(raw), (0, 30)).collect()}
    # Midnight in São Paulo is 02:00 UTC in summer time and 03:00 UTC otherwise.
    for month, wait, cutoff in ((dt.date(2018, 11, 1), 0, dt.datetime(2018, 12, 1, 2)), (dt.date(2024, 5, 1), 30, dt.datetime(2024, 7, 1, 3))):
        then = build_silver(history.arrived_before(raw, cutoff)).where(F.trunc("lead_created_at", "month") == F.lit(month))
        assert found.get((month, wait), (0, 0, 0)) == tuple(then.agg(F.count("*"), F.count_if("converted_to_mql"), F.count_if("converted_to_sal")).first())


def test_whole_rows_are_not_dealt_again_to_find_their_neighbours(spark, monkeypatch):
    carried, beside = [], steps._beside

    def noted(rows, *args, **kwargs):
        carried.append(rows.schema["state"].dataType.simpleString())
        return beside(rows, *args, **kwargs)

    monkeypatch.setattr(steps, "_beside", noted)
    assert lead_versions(raw_funnel_df(spark, FUNNEL_CSV)).count() > 0
    assert carried == ["struct<lead:binary>"] * 2


def test_leads_that_arrived_once_are_not_compared(spark, monkeypatch):
    # Made up: L30 arrives once, L31 too but with a broken stage order, L32 once in two copies, and L33 twice.
    head, *_ = FUNNEL_CSV.splitlines()
    line = "{},2024-02-05 12:00:00,{},,2024-02-01,{},e1,acme,A,HR,BR,0,0"
    raw = raw_funnel_df(spark, "\n".join([head, line.format("L30", "", "a"), line.format("L31", "2024-01-01 12:00:00", "a"), line.format("L32", "", "a"),
                                          line.format("L33", "", "a"), line.format("L33", "", "b")]) + "\n")
    raw = raw.unionByName(raw.where("id = 'L32'"))
    compared, counting = [], steps._counting
    monkeypatch.setattr(steps, "_counting", lambda rows: compared.append(rows.count()) or counting(rows))
    rows = lead_versions(raw).orderBy("lead_id", "valid_from").collect()
    assert [(r.lead_id, r.valid_from.minute, r.valid_to and r.valid_to.minute) for r in rows] == [("L30", 0, None), ("L32", 2, None), ("L33", 3, 4), ("L33", 4, None)]
    assert compared == [2]


def test_versions_of_chosen_columns(spark):
    # Made up: L30 first changes its campaign alone, then becomes an MQL.
    head, *_ = FUNNEL_CSV.splitlines()
    lead = "L30,2024-02-05 12:00:00,,,2024-02-01,{},e1,acme,A,HR,BR,{},0"
    raw = raw_funnel_df(spark, "\n".join([head, lead.format("a", 0), lead.format("b", 0), lead.format("b", 1)]) + "\n")
    rows = lead_versions(raw, columns=steps.COUNTED).orderBy("valid_from").collect()
    assert [(r.valid_from.minute, r.valid_to and r.valid_to.minute, r.converted_to_mql) for r in rows] == [(0, 2, False), (2, None, True)]
    assert normalized(month_close(lead_versions(raw, columns=steps.COUNTED), (0, 90)).collect()) == normalized(month_close(lead_versions(raw), (0, 90)).collect())


def test_no_records(spark):
    empty = raw_funnel_df(spark, FUNNEL_CSV, CONTRACT_BREAKERS_CSV).limit(0)
    assert lead_versions(empty).count() == 0 and month_close(lead_versions(empty), (0,)).count() == 0
