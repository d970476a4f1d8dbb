"""Small hand-made bronze tables with the edge cases the jobs must get right.

All rows are made up for the tests.  Fields are text as delivered; an empty
field is NULL.  Records arrive in the order listed, one minute apart.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession

from leadflow.schema import GOAL_FIELDS, LEAD_FIELDS, RAW_FUNNEL_COLUMNS

FUNNEL_CSV = """id,lead_created_date,mql_created_date,sal_created_date,lead_created_month,campaign_last_touch,identifier_last_touch,account_last_touch,icp_score,lead_type,country,converted_to_mql,converted_to_sal
,2024-02-05 12:00:00,,,2024-02-01,c1,e1,acme,A,HR,BR,0,0
L01,2024-02-01 12:00:00,,,2024-02-01,old,e1,acme,A,HR,BR,0,0
L01,2024-02-05 12:00:00,2024-02-05 12:00:00,2024-03-02 09:00:00,2024-02-01,c1,e1,acme,A,HR,BR,1,1
L02,2024-02-06 02:30:00,,2024-02-07 10:00:00,2024-02-01,c1,e2,acme,A,HR,BR,,1.0
L03,2024-02-02 12:00:00,,,2024-02-01,c1,e1,acme,A,HR,BR,0,0
L03,2024-02-08 12:00:00,2024-02-07 12:00:00,,2024-02-01,c1,e1,acme,A,HR,BR,1,0
L04,2024-02-08 12:00:00,,2024-02-07 12:00:00,2024-02-01,c1,e1,acme,A,HR,BR,0,1
L05,2024-02-09 15:00:00,2024-02-12 00:00:00,2024-02-10 00:00:00,2024-02-01,c2,e1,acme,A,HR,BR,1,1
L06,2024-02-01 02:30:00,,,2024-02-01,c2,e1,acme,A,HR,BR,0,0
L07,,,,,c3,e1,acme,A,HR,BR,0,0
L08,,2024-02-05 12:00:00,,,c3,e1,acme,A,HR,BR,1,0
L09,2024-02-05 13:00:00,,,2024-02-01,c1,e1,acme,A,Content,NA,0,0
L10,2024-02-05 14:00:00,,,2024-02-01,c1,e1,acme,,HR,BR,0,0
L11,2024-02-05 15:00:00,,,2024-02-01,c1,e1,acme,B,HR,BR,0,0
L12,2024-02-05 16:00:00,,,2024-02-01,,e1,acme,C,HR,BR,0,0
"""

GOALS_CSV = """data,conta,perfil,etapa,meta
01/02/2024,acme,A,Lead,200
1/2/2024,acme,A,Lead,100
01/02/2024,acme,A,MQL,60
01/02/2024,acme,A,sal,999
01/02/2024,acme,B,Lead,
15/02/2024,acme,C,Lead,90
01/02/2024,acme,,Lead,30
01/02/2024,globex,A,Lead,30
"""

# Rows that break the contract: an out-of-domain grade twice, and a lead whose
# MQL comes 20 minutes later in UTC but 40 minutes earlier in local time,
# because clocks went back that night.
CONTRACT_BREAKERS_CSV = """id,lead_created_date,mql_created_date,sal_created_date,lead_created_month,campaign_last_touch,identifier_last_touch,account_last_touch,icp_score,lead_type,country,converted_to_mql,converted_to_sal
L20,2024-02-05 12:00:00,,,2024-02-01,c1,e1,acme,E,HR,BR,0,0
L21,2024-02-05 12:00:00,,,2024-02-01,c1,e1,acme,a,HR,BR,0,0
L22,2018-02-18 01:50:00,2018-02-18 02:10:00,,2018-02-01,c1,e1,acme,A,HR,BR,1,0
"""

EXPECTED_GOLD_CSV = """2024-02-09,2024-02-01,acme,A,HR,BR,1,1,1,1,12:00:00.000000,10.0,2.0,0.0,300.0,60.0,0.0,3,2,3,1.0,1.0
2024-02-05,2024-02-01,acme,A,HR,BR,2,1,2,2,23:30:00.000000,10.0,2.0,0.0,300.0,60.0,0.0,2,1,2,0.5,2.0
2024-02-05,2024-02-01,acme,A,Content,,1,0,0,1,10:00:00.000000,10.0,2.0,0.0,300.0,60.0,0.0,1,0,0,0.0,
2024-02-05,2024-02-01,acme,,HR,BR,1,0,0,1,11:00:00.000000,,,,,,,1,0,0,0.0,
2024-02-05,2024-02-01,acme,B,HR,BR,1,0,0,1,12:00:00.000000,,0.0,0.0,,0.0,0.0,1,0,0,0.0,
2024-02-05,2024-02-01,acme,C,HR,BR,1,0,0,1,13:00:00.000000,,,,,,,1,0,0,0.0,
2024-01-31,2024-01-01,acme,A,HR,BR,1,0,0,1,23:30:00.000000,,,,,,,1,0,0,0.0,
,,acme,A,HR,BR,1,0,0,1,,,,,,,,1,0,0,0.0,
"""

EXPECTED_TOP_PAIRS = [("c1", "A", 3, 1, 2), ("c2", "A", 2, 1, 1), ("c1", "B", 1, 0, 0), ("c1", None, 1, 0, 0),
                      ("c3", "A", 1, 0, 0)]
EXPECTED_TOP_HAND_RAISE = [("c1", 4), ("c2", 2), ("c3", 1), (None, 1)]

ARRIVAL_START = dt.datetime(2024, 3, 1, 0, 0, 0)


def _rows(text: str) -> list[dict]:
    return list(csv.DictReader(io.StringIO(text)))


def _text(v: str) -> str | None:
    return None if v == "" else v


def raw_funnel_df(spark: SparkSession, *texts: str, source_file: str = "fixture.csv") -> DataFrame:
    rows = []
    for text in texts:
        for r in _rows(text):
            received = ARRIVAL_START + dt.timedelta(minutes=len(rows))
            rows.append(tuple(_text(r[c]) for c in LEAD_FIELDS) + (source_file, received))
    schema = ", ".join(f"{c} string" for c in LEAD_FIELDS) + ", source_file string, received_at timestamp"
    return spark.createDataFrame(rows, schema).select(*RAW_FUNNEL_COLUMNS)


def raw_metas_df(spark: SparkSession, text: str = GOALS_CSV) -> DataFrame:
    rows = [tuple(_text(r[c]) for c in GOAL_FIELDS) for r in _rows(text)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in GOAL_FIELDS))


def expected_gold() -> list[tuple]:
    def conv(i, v):
        if v == "":
            return None
        if i in (0, 1):
            return dt.date.fromisoformat(v)
        if i in (6, 7, 8, 9, 17, 18, 19):
            return int(v)
        if i in (11, 12, 13, 14, 15, 16, 20, 21):
            return float(v)
        return v

    return [tuple(conv(i, v) for i, v in enumerate(line.split(","))) for line in EXPECTED_GOLD_CSV.strip().splitlines()]
