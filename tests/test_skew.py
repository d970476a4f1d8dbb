"""Hot keys and large groups of copies."""

import pytest
from pyspark.sql import functions as F

from leadflow.operators import quality
from leadflow.operators.cleaning import build_silver, keep_latest
from leadflow.operators.skew import replicate
from tests.fixtures import FUNNEL_CSV, raw_funnel_df


def test_replicate_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 20)], "k string, n long")
    out = replicate(df, "n", chunk=3)
    got = {r.k: r.c for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {"b": 1, "c": 7, "d": 20}


def test_keep_latest_breaks_full_ties_repeatably(spark):
    df = spark.createDataFrame([("x", 1, "b"), ("x", 1, "a"), ("y", None, "z"), ("y", 0, "q")],
                               "k string, t int, v string")
    got = sorted(tuple(r) for r in keep_latest(df, "k", ["t"]).collect())
    assert got == [("x", 1, "b"), ("y", 0, "q")]


def test_hot_id_with_many_copies(spark):
    # A made-up test lead delivered 500 times: 300 identical copies of its
    # newest record plus 200 older versions that arrived earlier.
    raw = raw_funnel_df(spark, FUNNEL_CSV)
    hot = raw.where(F.col("id") == "L05")
    copies = hot.withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("_i")
    older = (hot.withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(200))))
             .withColumn("received_at", F.col("received_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.col("_i")))
             .withColumn("lead_created_date", F.lit("2024-02-09 14:00:00")).drop("_i"))
    data = raw.where(F.col("id") != "L05").unionByName(copies).unionByName(older).repartition(5)
    silver = build_silver(data)
    assert silver.count() == 9
    assert silver.where(F.col("lead_id") == "L05").collect()[0].lead_created_at.hour == 12
    rejects = quality.rejected_records(data)
    assert rejects.count() + 9 == data.count()
    by_reason = {r.reason: r.n for r in rejects.where(F.col("id") == "L05").groupBy("reason").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert by_reason == {"superseded": 499}


def test_only_records_that_arrive_together_are_compared_whole(spark, monkeypatch):
    # Made up: the newest record of L50 comes twice, that of L51 with another one at the same instant, and L52 has no arrival time.
    head, *_ = FUNNEL_CSV.splitlines()
    line = "{},2024-02-0{} 12:00:00,{},,2024-02-01,{},e1,acme,A,HR,BR,0,0"
    raw = raw_funnel_df(spark, "\n".join([head, line.format("L50", 1, "", "a"), line.format("L50", 2, "", "a"), line.format("L51", 1, "", "a"),
                                          line.format("L52", 1, "2024-01-01 12:00:00", "a"), line.format("L53", 1, "2024-01-01 12:00:00", "a"),
                                          line.format("", 1, "", "a")]) + "\n")
    raw = raw.withColumn("received_at", F.when(F.col("id").isNull() | (F.col("id") != "L52"), F.col("received_at")))
    twin = raw.where("id = 'L51'").withColumn("campaign_last_touch", F.lit("b"))
    raw = raw.unionByName(raw.where("id = 'L50' and lead_created_date like '2024-02-02%'")).unionByName(twin)
    compared, keep = [], quality.keep_latest
    monkeypatch.setattr(quality, "keep_latest", lambda df, *args: compared.append(df.count()) or keep(df, *args))
    rejects = quality.rejected_records(raw)
    assert rejects.columns == [*raw.columns, "reason"]
    found = sorted((r.id or "", r.lead_created_date[9], r.campaign_last_touch, r.reason) for r in rejects.collect())
    assert found == [("", "1", "a", "missing_id"), ("L50", "1", "a", "superseded"), ("L50", "2", "a", "superseded"), ("L51", "1", "a", "superseded"),
                     ("L52", "1", "a", "stage_before_lead"), ("L53", "1", "a", "stage_before_lead")]
    assert compared == [4]


def test_unreadable_times_of_a_dropped_record_fail_the_job(spark):
    # Made up: the SAL time of an older record, whose MQL time is before the lead, is no time.
    head, *_ = FUNNEL_CSV.splitlines()
    lines = ["L60,2024-02-01 12:00:00,2024-01-01 12:00:00,soon,2024-02-01,c1,e1,acme,A,HR,BR,0,0", "L60,2024-02-02 12:00:00,,,2024-02-01,c1,e1,acme,A,HR,BR,0,0"]
    with pytest.raises(Exception, match="unparseable SAL instant text: soon"):
        quality.rejected_records(raw_funnel_df(spark, "\n".join([head, *lines]) + "\n")).collect()
