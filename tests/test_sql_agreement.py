"""Every job with a plain-SQL statement returns the same rows as DuckDB running that statement."""

import pytest

from leadflow.plans import delivery, gold, silver
from tests.compare import assert_same_rows, data_dir


def test_gate_passes_with_sql_counts(spark):
    tables = data_dir("sf0.001")
    assert_same_rows(gold.contract_gate(spark, tables), gold.CONTRACT_GATE_SQL, tables)


def test_stored_refresh_matches_sql(spark):
    tables = data_dir("sf0.001")
    assert_same_rows(silver.clean_funnel_silver(spark, tables), silver.CLEAN_FUNNEL_SQL, tables)
