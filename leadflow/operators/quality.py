"""Data-quality diagnostics: contract violations on uncleaned records, rejected
records, repeated keys, record ties, goal-row problems and reconciliation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.calendar import local_day, month_start
from leadflow.functions.instants import to_local
from leadflow.functions.missing import MISSING_TOKENS, normalize_missing, nullify_missing
from leadflow.operators.cleaning import (
    LEAD_UTC,
    MQL_UTC,
    SAL_UTC,
    keep_latest,
    stage_order_ok,
    with_instants,
)
from leadflow.operators.contracts import domain_rule, not_before_rule, null_id_rule
from leadflow.operators.contracts import violation_rows as rows_breaking
from leadflow.operators.skew import replicate
from leadflow.schema import GOAL_FIELDS, GOLD_KEY, ICP_GRADES, LEAD_FIELDS, MONTH_GROUP
from leadflow.session import stored_midway

# Rule names used when listing violating rows.
ROW_RULES = ("null_id", "mql_before_lead", "icp_domain")


def typed_uncleaned(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Every raw row, repeats kept: missing tokens as NULL and instants as São Paulo wall-clock time."""
    tokens = list(tokens)
    df = with_instants(raw, tokens)
    df = normalize_missing(df, [c for c in LEAD_FIELDS if c in raw.columns], tokens)
    return df.withColumns(
        {
            "lead_created_at": to_local(LEAD_UTC),
            "mql_created_at": to_local(MQL_UTC),
            "sal_created_at": to_local(SAL_UTC),
        }
    )


def uncleaned_rules(allowed: Sequence[str] = ICP_GRADES) -> dict:
    """The three contract rules, named for listing, on uncleaned typed records."""
    return {
        "null_id": null_id_rule("id"),
        "mql_before_lead": not_before_rule("mql_created_at", "lead_created_at"),
        "icp_domain": domain_rule("icp_score", allowed),
    }


def violation_rows(typed: DataFrame, allowed: Sequence[str] = ICP_GRADES) -> DataFrame:
    """One row per (record, rule broken): id, received_at, icp_score, local lead and MQL times, rule."""
    keep = ["id", "received_at", "icp_score", "lead_created_at", "mql_created_at"]
    return rows_breaking(typed, uncleaned_rules(allowed), keep)


def rejected_records(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Every raw record that does not become a silver row, with the first reason that applies.

    'missing_id', 'superseded' (a newer record of the id exists; of identical
    copies of the kept record one is kept and the others are superseded) or
    'stage_before_lead' (the id's newest record breaks the stage order, so the
    lead is dropped).  The newest arrival of each id is found from the id and
    the times alone, so whole records are shuffled once, to meet it.  Only
    where several records share that arrival are they compared as a whole.
    """
    tokens = list(tokens)
    cols = list(raw.columns)
    key_ok = nullify_missing("id", tokens).isNotNull()
    missing = raw.where(~key_ok).select(*cols, F.lit("missing_id").alias("reason"))

    typed = with_instants(raw.where(key_ok), tokens)
    arrival = [c for c in ("received_at", "source_file") if c in cols][:1]
    arrivals = typed.groupBy("id", *arrival).agg(F.max(LEAD_UTC).alias(LEAD_UTC), F.count(F.lit(1)).alias("_records"))
    newest = arrivals.groupBy("id").agg(F.max(F.struct(LEAD_UTC, *arrival, "_records")).alias("_newest"))
    # Each stage has a column of its own, so that its text is read in every record and fails the job if it can't be.
    short = typed.select(*cols, stage_order_ok(LEAD_UTC, MQL_UTC).alias("_mql_ok"), stage_order_ok(LEAD_UTC, SAL_UTC).alias("_sal_ok"))
    older = F.lit(False)
    for c in arrival:
        older = older | ~F.col(c).eqNullSafe(F.col(f"_newest.{c}"))
    reason = (F.when(older, F.lit("superseded"))
              .when(F.col("_newest._records") > 1, F.lit("together"))
              .when(~(F.col("_mql_ok") & F.col("_sal_ok")), F.lit("stage_before_lead")))
    judged = short.join(newest, "id").select(*cols, reason.alias("reason"))
    judged = stored_midway(judged.where(F.col("reason").isNotNull()))
    together = _all_but_newest(judged.where(F.col("reason") == "together").select(*cols), tokens)
    return missing.unionByName(judged.where(F.col("reason") != "together")).unionByName(together)


def _all_but_newest(keyed: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """The records without one copy of each id's newest, unless that breaks the stage order; with the reason.

    Copies are first collapsed to one row with a count (combined map-side), the
    per-id choice is an aggregate, and rows are expanded back at the end, so
    neither a hot id nor a large group of copies is gathered into one task.
    """
    cols = list(keyed.columns)
    copies = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    order = [LEAD_UTC] + [c for c in ("received_at", "source_file") if c in cols]
    best = keep_latest(with_instants(keyed, tokens), "id", order)
    decision = best.select(
        F.col("id").alias("_id"),
        F.struct(*[F.col(c) for c in cols if c != "id"]).alias("_kept"),
        stage_order_ok(LEAD_UTC, MQL_UTC, SAL_UTC).alias("_valid"),
    )
    joined = copies.join(decision, copies["id"] == decision["_id"], "inner")
    is_kept = F.struct(*[F.col(c) for c in cols if c != "id"]).eqNullSafe(F.col("_kept"))
    counts = F.array(
        F.struct((F.col("_n") - is_kept.cast("long")).alias("_count"), F.lit("superseded").alias("reason")),
        F.struct((is_kept & ~F.col("_valid")).cast("long").alias("_count"), F.lit("stage_before_lead").alias("reason")))
    return replicate(joined.select(*cols, F.inline(counts)), "_count").select(*cols, "reason")


def repeated_ids(keyed_raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Ids with more than one record: records, distinct records, distinct lead instants, arrival span."""
    cols = list(keyed_raw.columns)
    typed = with_instants(keyed_raw, tokens)
    per_row = typed.groupBy(*cols, LEAD_UTC).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_row.groupBy("id").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_distinct(LEAD_UTC).alias("distinct_lead_instants"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.where(F.col("records") > 1)


def _digest(*columns: str) -> Column:
    """A short stand-in for the values of several columns, to compare them without moving them."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])).cast("binary")))


def latest_ties(keyed_raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Ids whose newest non-NULL lead instant is carried by records differing in a lead field.

    Records are compared by digests, so that only these, the id and the times are shuffled.
    """
    others = ["id", *[c for c in keyed_raw.columns if c not in LEAD_FIELDS and c != "received_at"]]
    typed = with_instants(keyed_raw, tokens).where(F.col(LEAD_UTC).isNotNull())
    short = typed.select("id", LEAD_UTC, "received_at", _digest(*LEAD_FIELDS).alias("_fields"), _digest(*others).alias("_others"))
    records = short.distinct()
    per_fields = records.groupBy("id", LEAD_UTC, "_fields").agg(F.count(F.lit(1)).alias("_records"), F.max("received_at").alias("_kept_at"))
    per_instant = per_fields.groupBy("id", LEAD_UTC).agg(
        F.count(F.lit(1)).alias("_fields"), F.sum("_records").alias("_records"), F.max("_kept_at").alias("_kept_at"))
    newest = per_instant.groupBy("id").agg(F.max(F.struct(LEAD_UTC, "_fields", "_records", "_kept_at")).alias("_t"))
    return newest.where(F.col("_t._fields") > 1).select(
        "id", F.col("_t._records").alias("tied_records"), F.col("_t._kept_at").alias("kept_received_at"))


def repeated_goal_keys(typed_goals: DataFrame) -> DataFrame:
    """Goal keys (date, account, grade, stage) given more than once, with their amounts."""
    agg = typed_goals.groupBy("mes_meta", "conta", "perfil", "etapa").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("meta_value").alias("distinct_amounts"),
        F.sum("meta_value").alias("total_meta"),
    )
    return agg.where(F.col("rows") > 1)


def rejected_goal_rows(typed_goals: DataFrame, stages: Sequence[str] = ("Lead", "MQL", "SAL")) -> DataFrame:
    """Goal rows that can never reach the delivery table, with the first reason that applies."""
    reason = (
        F.when(F.col("etapa").isNull() | ~F.col("etapa").isin(list(stages)), F.lit("unknown_stage"))
        .when(F.col("meta_value").isNull(), F.lit("missing_amount"))
        .when(F.col("perfil").isNull(), F.lit("null_profile"))
        .when(F.dayofmonth("mes_meta") != 1, F.lit("not_first_of_month"))
    )
    return typed_goals.select(*GOAL_FIELDS, reason.alias("reason")).where(F.col("reason").isNotNull())


def goals_without_actuals(goals: DataFrame, gold: DataFrame) -> DataFrame:
    """Daily-goal rows that no gold row picks up (plain equality; NULL grade never matches)."""
    g = gold.select(F.col("referencia_mes").alias("_m"), F.col("account").alias("_a"),
                    F.col("icp_score").alias("_p")).distinct()
    cond = (F.col("mes_meta") == F.col("_m")) & (F.col("conta") == F.col("_a")) & (F.col("perfil") == F.col("_p"))
    return goals.join(g, cond, "left_anti").select("mes_meta", "conta", "perfil", "goal_leads", "goal_mql", "goal_sal")


def actuals_without_goals(gold: DataFrame) -> DataFrame:
    """Gold rows without any goal, summarised by month, account and grade."""
    no_goal = gold.where(F.col("meta_leads_mensal").isNull() & F.col("meta_mql_mensal").isNull()
                         & F.col("meta_sal_mensal").isNull())
    return no_goal.groupBy("referencia_mes", "account", "icp_score").agg(
        F.count(F.lit(1)).alias("gold_rows"), F.sum("qtd_leads").alias("leads"))


def month_label_mismatch(silver: DataFrame) -> DataFrame:
    """Leads whose delivered month label differs from the local month of their creation time."""
    local_month = month_start(local_day("lead_created_at"))
    return silver.where(~F.col("lead_created_month").eqNullSafe(local_month)).select(
        "lead_id", "lead_created_month", local_month.alias("referencia_mes"))


def clock_change_conflicts(silver: DataFrame) -> DataFrame:
    """Leads whose local MQL time is before the local lead time (valid in UTC, clocks went back)."""
    return silver.where(F.col("mql_created_at") < F.col("lead_created_at")).select(
        "lead_id", "lead_created_at", "mql_created_at")


def field_profile(raw: DataFrame, columns: Sequence[str] = LEAD_FIELDS,
                  tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Per text column: rows, missing values, distinct other values and longest value.

    The columns are unpivoted into (column_name, value) pairs so the distinct
    counts become one aggregation keyed by (column_name, value), which spreads
    over the cluster, followed by a small one per column.
    """
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nullify_missing(c, tokens).alias("value")) for c in columns
    ])).alias("p")).select("p.column_name", "p.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def arrival_stats(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Per landing file: records, distinct valid ids, ids first seen there, arrival span."""
    ident = nullify_missing("id", tokens)
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(ident).alias("distinct_ids"),
        F.min("received_at").alias("min_received_at"),
        F.max("received_at").alias("max_received_at"),
    )
    keyed = raw.where(ident.isNotNull())
    first = keyed.groupBy("id").agg(F.min(F.struct("received_at", "source_file")).alias("_first"))
    first_seen = first.groupBy(F.col("_first.source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("first_seen_ids"))
    out = per_file.join(first_seen, "source_file", "left")
    return out.select("source_file", "records", "distinct_ids",
                      F.coalesce("first_seen_ids", F.lit(0)).alias("first_seen_ids"),
                      "min_received_at", "max_received_at")


def reconciliation_checks(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Named consistency checks of gold against silver: expected, actual, passed.

    Each side of each check is one scalar aggregate emitted as a (check,
    side, value) row; a final tiny aggregate lines the sides up.
    """
    silver_stats = silver.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("lead_id").alias("ids"))
    gold_stats = gold.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("qtd_leads"), F.lit(0)).alias("leads"),
        F.count_distinct(F.struct(*GOLD_KEY)).alias("keys"),
    )
    months = gold.groupBy(*MONTH_GROUP).agg(
        F.sum("qtd_leads").alias("_total"),
        F.max(F.struct("referencia_data", "mtd_leads")).alias("_last"),
    ).agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("_last.mtd_leads") == F.col("_total")).alias("matching"),
    )

    def side(df: DataFrame, name: str, which: str, column: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.lit(which).alias("side"),
                         F.col(column).cast("long").alias("value"))

    parts = [
        side(silver_stats, "gold_leads_match_silver", "expected", "rows"),
        side(gold_stats, "gold_leads_match_silver", "actual", "leads"),
        side(gold_stats, "gold_keys_unique", "expected", "rows"),
        side(gold_stats, "gold_keys_unique", "actual", "keys"),
        side(months, "mtd_month_end_matches", "expected", "groups"),
        side(months, "mtd_month_end_matches", "actual", "matching"),
        side(silver_stats, "silver_ids_unique", "expected", "rows"),
        side(silver_stats, "silver_ids_unique", "actual", "ids"),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    out = long.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "expected", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("side") == "actual", F.col("value"))).alias("actual"),
    )
    return out.withColumn("passed", F.col("expected") == F.col("actual"))
