"""Parsing landing CSV lines: quoting, headers, quarantine and bronze loads."""

import duckdb
import pytest
from leadflow.schema import GOAL_FIELDS, LEAD_FIELDS
from tests.csv_reference import parse_line

BOM = "﻿"
HEADER = ",".join(LEAD_FIELDS)
REORDERED = ",".join(LEAD_FIELDS[5:] + LEAD_FIELDS[:5])

# Made-up landing files for the tests.
LINES = [
    ("funnel_email_a.csv", 1, BOM + HEADER),
    ("funnel_email_a.csv", 2, 'L1,2024-01-01 10:00:00,,,2024-01-01,"Webinar ""Growth"", 25",em-1,"Acme, Inc",A,HR,BR,0,0'),
    ("funnel_email_a.csv", 3, ""),
    ("funnel_email_a.csv", 4, 'L2,2024-01-01 11:00:00,,,2024-01-01,"open quote,em-1,Acme,A,HR,BR,0,0'),
    ("funnel_email_a.csv", 5, 'L3,2024-01-01 12:00:00,,,2024-01-01,c"x,em-1,Acme,A,HR,BR,0,0'),
    ("funnel_email_a.csv", 6, 'L4,2024-01-01 13:00:00,,,2024-01-01,"c"x,em-1,Acme,A,HR,BR,0,0'),
    ("funnel_email_a.csv", 7, "L5,2024-01-01 14:00:00,,,2024-01-01,c,em-1,Acme,A,HR,BR,0"),
    ("funnel_email_a.csv", 8, 'L6,NULL, ,"",2024-01-01,  spaced  ,em-1,Açaí ☕,NA,HR,BR,1.0,0'),
    ("funnel_email_b.csv", 1, REORDERED + ",email_hash"),
    ("funnel_email_b.csv", 2, "camp,ident,acct,B,Content,MX,1,0,L7,2024-02-01T10:00:00Z,,,2024-02-01,abc123"),
    ("metas_monthly.csv", 1, ",".join(GOAL_FIELDS)),
    ("metas_monthly.csv", 2, "01/02/2024,Acme,A,Lead,10"),
    ("metas_monthly.csv", 3, "01/02/2024,Acme,A,Lead,10"),
    ("metas_monthly.csv", 4, "01/02/2024,Acme,A"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_reference_parser_cases():
    assert parse_line('a,"b,c",""') == ([("u", "a"), ("q", "b,c"), ("q", "")], None)
    assert parse_line('"x"y')[1] == "bad_quote"
    assert parse_line('a"b')[1] == "bad_quote"
    assert parse_line('"open')[1] == "bad_quote"
