"""Goal gaps, spelling and the forecast, against rows worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from leadflow.operators.planning import forecast_leads, goal_gaps, lost_to_spelling
from leadflow.plans.analytics import monthly_lead_forecast
from leadflow.plans.silver import silver
from tests.compare import data_dir, normalized

DAY = dt.date
GOAL = "mes_meta date, conta string, perfil string, goal_leads double, goal_mql double, goal_sal double"
LEAD = "lead_created_at timestamp_ntz, account_last_touch string, icp_score string, converted_to_mql boolean, converted_to_sal boolean"


def leads(spark, *groups):
    """Made-up leads: day, account, grade, number, MQLs and SALs among them."""
    rows = [(dt.datetime.combine(day, dt.time(12)) if day else None, account, grade, i < mql, i < sal)
            for day, account, grade, n, mql, sal in groups for i in range(n)]
    return spark.createDataFrame(rows, LEAD)


def test_goal_gaps(spark):
    goals = spark.createDataFrame([
        (DAY(2024, 2, 1), "acme", "A", 30.0, 0.0, None),  # one lead a day
        (DAY(2024, 3, 1), "acme", "A", 30.0, 3.0, 0.0),
        (DAY(2024, 3, 15), "acme", "A", 900.0, 0.0, 0.0), (DAY(2024, 3, 1), None, "A", 900.0, 0.0, 0.0), (DAY(2024, 4, 1), "acme", "A", 30.0, 0.0, 0.0),
    ], GOAL)
    silver_rows = leads(
        spark,
        (DAY(2024, 2, 1), "acme", "A", 4, 0, 0),   # enough for 5 days: 4 = 0.8 * 5 is not short; days 6 to 8 are
        (DAY(2024, 2, 9), "acme", "A", 20, 0, 0),  # 24 is enough to the 29th, as 0.8 * 29 = 23.2
        (DAY(2024, 3, 2), "acme", "A", 1, 0, 0),   # never enough: short from the 1st to the last day with a lead
        (DAY(2024, 3, 5), "acme ", "A", 9, 9, 0), (None, "acme", "A", 9, 9, 9),
    )
    assert normalized(goal_gaps(silver_rows, goals).collect()) == normalized([
        (DAY(2024, 2, 1), "acme", "A", "Lead", DAY(2024, 2, 6), DAY(2024, 2, 8), 3, 4, 8.0),
        (DAY(2024, 3, 1), "acme", "A", "Lead", DAY(2024, 3, 1), DAY(2024, 3, 5), 5, 1, 5.0),
        (DAY(2024, 3, 1), "acme", "A", "MQL", DAY(2024, 3, 1), DAY(2024, 3, 5), 5, 0, 0.5),
    ])
    assert goal_gaps(silver_rows, goals, min_days=6).count() == 0
    assert goal_gaps(silver_rows.limit(0), goals).count() == 0


def test_goals_lost_to_spelling(spark):
    march = DAY(2024, 3, 1)
    goals = spark.createDataFrame([(march, name, "A", 1.0, 1.0, 1.0) for name in ("Acme", "ACME ", "São João", "Globex", None)], GOAL)
    found = lost_to_spelling(leads(
        spark, (DAY(2024, 3, 9), "acme", "A", 3, 2, 1), (DAY(2024, 3, 8), "acme", "A", 1, 0, 0), (DAY(2024, 3, 9), "Acme", "A", 5, 0, 0),
        (DAY(2024, 3, 9), "\tglobex ", "A", 2, 0, 0), (DAY(2024, 3, 9), "sao joao", "A", 2, 0, 0), (DAY(2024, 3, 9), "São  João", "A", 2, 0, 0),
        (DAY(2024, 4, 9), "acme", "A", 2, 0, 0), (DAY(2024, 3, 9), "acme", "B", 2, 0, 0), (DAY(2024, 3, 9), None, "A", 2, 0, 0),
    ), goals)
    assert normalized(found.collect()) == normalized([("acme", "Acme", 4, 2, 1), ("acme", "ACME ", 4, 2, 1), ("\tglobex ", "Globex", 2, 0, 0)])


def test_forecast_of_a_straight_line(spark):
    months = [DAY(2023, m, 9) for m in range(1, 13)]
    rows = leads(spark, *[(day, "big", "A", 3 * (i + 1), 0, 0) for i, day in enumerate(months)], *[(day, None, "A", i + 1, 0, 0) for i, day in enumerate(months)],
                 (DAY(2020, 1, 1), "old", "A", 7, 0, 0), (None, "undated", "A", 1, 0, 0))
    found = {(r.referencia_mes.month, r.account): round(r.expected_leads, 6) for r in forecast_leads(rows, DAY(2024, 1, 1)).collect()}
    assert found == {(m, a): round(s * 4 * (12 + m), 6) for m in (1, 2, 3) for a, s in (("big", 0.75), (None, 0.25), ("old", 0), ("undated", 0))}
    assert [r.expected_leads for r in forecast_leads(rows.where("account_last_touch = 'old'"), DAY(2024, 1, 1)).collect()] == [0.0] * 3


def test_forecast_error(spark):
    folder = data_dir("sf0.1")
    month = F.trunc("lead_created_at", "month").alias("referencia_mes")
    actual = silver(spark, folder).groupBy(month, F.col("account_last_touch").alias("account")).count()
    actual = {(r.referencia_mes, r.account): r["count"] for r in actual.collect() if r.referencia_mes and DAY(2024, 7, 1) <= r.referencia_mes < DAY(2024, 10, 1)}
    expected = {(r.referencia_mes, r.account): r.expected_leads for r in monthly_lead_forecast(spark, folder).collect()}
    wrong = sum(abs(expected.get(key, 0) - actual.get(key, 0)) for key in actual.keys() | expected.keys())
    assert sum(actual.values()) > 5000 and wrong <= 0.20 * sum(actual.values())
