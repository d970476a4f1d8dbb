"""Data-quality jobs over the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import quality
from leadflow.operators.cleaning import require_key
from leadflow.operators.contracts import contract_counts, contract_rules
from leadflow.operators.goals import build_daily_goals, typed_goals
from leadflow.operators.metrics import delivery_metrics
from leadflow.plans.gold import gold
from leadflow.plans.silver import silver
from leadflow.plans.sqltext import CLEAN_FUNNEL_CTE, TYPED_RAW_CTE, instant, local, nz, with_ctes
from leadflow.schema import LEAD_FIELDS, RAW_FUNNEL_COLUMNS
from leadflow.session import configure
from leadflow.sources import bronze
from leadflow.sources.store import TableStore, session_store

REJECTS_TABLE = "clean_funnel_rejects"


def _uncleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return quality.typed_uncleaned(bronze.raw_funnel(spark, tables_dir))


def _uncleaned_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = contract_rules(key="id")
    return contract_counts(_uncleaned(spark, tables_dir), rules)


def contract_null_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule one on every uncleaned record: records without an id."""
    return _uncleaned_counts(spark, tables_dir).select("null_ids")


def contract_mql_before_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule two on every uncleaned record: local MQL time before local lead time."""
    return _uncleaned_counts(spark, tables_dir).select("temporal_errors")


def contract_icp_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule three on every uncleaned record: ICP grades outside A to D."""
    return _uncleaned_counts(spark, tables_dir).select("domain_errors")


def contract_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uncleaned records breaking each contract rule, one row per (record, rule)."""
    return quality.violation_rows(_uncleaned(spark, tables_dir))


def clean_funnel_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that do not become silver rows, with the reason; stored as a quarantine table."""
    configure(spark)
    rejects = quality.rejected_records(bronze.raw_funnel(spark, tables_dir))
    return session_store(spark).replace(rejects, REJECTS_TABLE)


def repeated_lead_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead ids delivered more than once, with versions and arrival span."""
    configure(spark)
    return quality.repeated_ids(require_key(bronze.raw_funnel(spark, tables_dir)))


def latest_record_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose newest lead instant is shared by differing records."""
    configure(spark)
    return quality.latest_ties(require_key(bronze.raw_funnel(spark, tables_dir)))


def repeated_goal_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal keys given more than once, whose amounts the pivot adds."""
    configure(spark)
    return quality.repeated_goal_keys(typed_goals(bronze.raw_metas(spark, tables_dir)))


def goal_rows_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal rows that can never reach the delivery table, with the reason."""
    configure(spark)
    return quality.rejected_goal_rows(typed_goals(bronze.raw_metas(spark, tables_dir)))


def goals_without_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal rows no delivery row picks up."""
    configure(spark)
    goals = build_daily_goals(bronze.raw_metas(spark, tables_dir))
    return quality.goals_without_actuals(goals, gold(spark, tables_dir))


def actuals_without_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows without a goal, by month, account and grade."""
    return quality.actuals_without_goals(gold(spark, tables_dir))


def month_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned leads whose month label disagrees with their local month."""
    return quality.month_label_mismatch(silver(spark, tables_dir))


def clock_change_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned leads whose local MQL time falls before the local lead time."""
    return quality.clock_change_conflicts(silver(spark, tables_dir))


def raw_funnel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, distinct values and longest value of each raw lead field."""
    configure(spark)
    return quality.field_profile(bronze.raw_funnel(spark, tables_dir))


def delivery_arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct and first-seen ids, and arrival span per landing file."""
    configure(spark)
    return quality.arrival_stats(bronze.raw_funnel(spark, tables_dir))


def check_stored_tables(store: TableStore) -> DataFrame:
    """Consistency checks of the stored gold table against the stored silver."""
    return quality.reconciliation_checks(store.read("clean_funnel"), store.read("tb_delivery_metrics"))


def gold_reconciliation_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver and gold, then check the stored tables against each other."""
    store = session_store(spark)
    stored = store.replace(silver(spark, tables_dir), "clean_funnel")
    store.replace(delivery_metrics(stored, build_daily_goals(bronze.raw_metas(spark, tables_dir))), "tb_delivery_metrics")
    return check_stored_tables(store)


# Plain-SQL statements of the same results over the bronze tables.
_RAW15 = ", ".join(RAW_FUNNEL_COLUMNS)
_UNCLEANED = TYPED_RAW_CTE + f""",
uncleaned AS (
    SELECT id, received_at, icp_score, {local('li')} AS lead_created_at, {local('mi')} AS mql_created_at
    FROM typed_raw
)"""

CONTRACT_NULL_IDS_SQL = with_ctes(_UNCLEANED, select="SELECT COUNT(*) FILTER (WHERE id IS NULL) AS null_ids "
                                                     "FROM uncleaned")
CONTRACT_MQL_BEFORE_LEAD_SQL = with_ctes(
    _UNCLEANED, select="SELECT COUNT(*) FILTER (WHERE mql_created_at < lead_created_at) AS temporal_errors "
                       "FROM uncleaned")
CONTRACT_ICP_DOMAIN_SQL = with_ctes(
    _UNCLEANED, select="SELECT COUNT(*) FILTER (WHERE icp_score IS NOT NULL AND icp_score NOT IN "
                       "('A', 'B', 'C', 'D')) AS domain_errors FROM uncleaned")
CONTRACT_TOTALS_SQL = with_ctes(
    _UNCLEANED,
    select="SELECT COUNT(*) FILTER (WHERE id IS NULL) AS null_ids, "
           "COUNT(*) FILTER (WHERE mql_created_at < lead_created_at) AS temporal_errors, "
           "COUNT(*) FILTER (WHERE icp_score IS NOT NULL AND icp_score NOT IN ('A', 'B', 'C', 'D')) AS domain_errors "
           "FROM uncleaned",
)
CONTRACT_VIOLATION_ROWS_SQL = with_ctes(
    _UNCLEANED,
    select="SELECT *, 'null_id' AS rule FROM uncleaned WHERE id IS NULL UNION ALL "
           "SELECT *, 'mql_before_lead' FROM uncleaned WHERE mql_created_at < lead_created_at UNION ALL "
           "SELECT *, 'icp_domain' FROM uncleaned WHERE icp_score IS NOT NULL AND icp_score NOT IN ('A', 'B', 'C', 'D')",
)

CLEAN_FUNNEL_REJECTS_SQL = f"""
WITH t AS (
    SELECT *, {nz('id')} AS kid,
           {instant(nz('lead_created_date'))} AS li, {instant(nz('mql_created_date'))} AS mi,
           {instant(nz('sal_created_date'))} AS si
    FROM raw_funnel
), r AS (
    SELECT *, row_number() OVER (PARTITION BY kid ORDER BY li DESC NULLS LAST, received_at DESC) AS rn FROM t
)
SELECT {_RAW15}, CASE WHEN kid IS NULL THEN 'missing_id' WHEN rn > 1 THEN 'superseded'
                      ELSE 'stage_before_lead' END AS reason
FROM r
WHERE kid IS NULL OR rn > 1
   OR NOT ((mi IS NULL OR COALESCE(mi >= li, false)) AND (si IS NULL OR COALESCE(si >= li, false)))"""

REPEATED_LEAD_IDS_SQL = f"""
SELECT id, COUNT(*) AS records, COUNT(DISTINCT ({_RAW15})) AS distinct_records,
       COUNT(DISTINCT {instant(nz('lead_created_date'))}) AS distinct_lead_instants,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM raw_funnel WHERE {nz('id')} IS NOT NULL
GROUP BY id HAVING COUNT(*) > 1"""

LATEST_RECORD_TIES_SQL = f"""
WITH t AS (
    SELECT *, {instant(nz('lead_created_date'))} AS li FROM raw_funnel WHERE {nz('id')} IS NOT NULL
), newest AS (
    SELECT t.* FROM t JOIN (SELECT id AS nid, MAX(li) AS mli FROM t GROUP BY id) m
      ON t.id = m.nid AND t.li = m.mli
)
SELECT id, COUNT(DISTINCT ({_RAW15})) AS tied_records, MAX(received_at) AS kept_received_at
FROM newest GROUP BY id
HAVING COUNT(DISTINCT ({", ".join(LEAD_FIELDS)})) > 1"""

_TYPED_GOALS = f"""goal_rows AS (
    SELECT {nz('data')} AS data, {nz('conta')} AS conta, {nz('perfil')} AS perfil, {nz('etapa')} AS etapa,
           {nz('meta')} AS meta, CAST({nz('meta')} AS DOUBLE) AS meta_value,
           CAST(strptime({nz('data')}, '%d/%m/%Y') AS DATE) AS mes_meta
    FROM raw_metas
)"""

REPEATED_GOAL_KEYS_SQL = with_ctes(
    _TYPED_GOALS,
    select="SELECT mes_meta, conta, perfil, etapa, COUNT(*) AS rows, COUNT(DISTINCT meta_value) AS distinct_amounts, "
           "SUM(meta_value) AS total_meta FROM goal_rows GROUP BY 1, 2, 3, 4 HAVING COUNT(*) > 1",
)

GOAL_ROWS_REJECTED_SQL = with_ctes(
    _TYPED_GOALS,
    select="SELECT * FROM (SELECT data, conta, perfil, etapa, meta, CASE "
           "WHEN etapa IS NULL OR etapa NOT IN ('Lead', 'MQL', 'SAL') THEN 'unknown_stage' "
           "WHEN meta_value IS NULL THEN 'missing_amount' WHEN perfil IS NULL THEN 'null_profile' "
           "WHEN day(mes_meta) <> 1 THEN 'not_first_of_month' END AS reason FROM goal_rows) WHERE reason IS NOT NULL",
)


MONTH_LABEL_MISMATCH_SQL = with_ctes(
    CLEAN_FUNNEL_CTE,
    select="SELECT lead_id, lead_created_month, "
           "CAST(date_trunc('month', CAST(lead_created_at AS DATE)) AS DATE) AS referencia_mes FROM clean_funnel "
           "WHERE lead_created_month IS DISTINCT FROM CAST(date_trunc('month', CAST(lead_created_at AS DATE)) AS DATE)",
)

CLOCK_CHANGE_CONFLICTS_SQL = with_ctes(
    CLEAN_FUNNEL_CTE,
    select="SELECT lead_id, lead_created_at, mql_created_at FROM clean_funnel WHERE mql_created_at < lead_created_at",
)

RAW_FUNNEL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {nz(c)} IS NULL) AS missing, "
    f"COUNT(DISTINCT {nz(c)}) AS distinct_values, MAX(length({nz(c)})) AS max_length FROM raw_funnel"
    for c in LEAD_FIELDS
)

DELIVERY_ARRIVAL_STATS_SQL = f"""
WITH firsts AS (
    SELECT id, arg_min(source_file, received_at) AS first_file
    FROM raw_funnel WHERE {nz('id')} IS NOT NULL GROUP BY id
), per_file AS (
    SELECT source_file, COUNT(*) AS records, COUNT(DISTINCT {nz('id')}) AS distinct_ids,
           MIN(received_at) AS min_received_at, MAX(received_at) AS max_received_at
    FROM raw_funnel GROUP BY source_file
)
SELECT p.source_file, records, distinct_ids,
       (SELECT COUNT(*) FROM firsts f WHERE f.first_file = p.source_file) AS first_seen_ids,
       min_received_at, max_received_at
FROM per_file p"""
