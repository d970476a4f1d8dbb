"""Streaming jobs over lead records landing as Parquet files in a folder.

Each job is a Structured Streaming query with its progress in a checkpoint.
Silver and the daily counts are kept by ``foreachBatch``: every micro-batch
is merged into stored tables with replacements that are atomic and
idempotent, so a batch replayed after a stop takes effect once.  The
contract monitor is a streaming aggregation whose running totals live in the
checkpoint's state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.operators import history
from leadflow.operators.contracts import contract_counts, contract_rules
from leadflow.operators.metrics import daily_metrics, with_calendar
from leadflow.operators.quality import typed_uncleaned
from leadflow.plans.history import SILVER_TABLE, STATE_TABLE, add_delivery, apply_delivery
from leadflow.schema import GOLD_KEY
from leadflow.sources.store import TableStore

COUNTS_TABLE = "daily_stage_counts"
AFFECTED_TABLE = "daily_stage_counts_affected"
MONITOR_TABLE = "contract_monitor"


def lead_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lead records arriving as Parquet files in ``source_dir``, as a stream."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def start_silver_stream(spark: SparkSession, store: TableStore, source_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the silver table current from a stream of raw lead records.

    Each micro-batch is added to the stored state, and silver shows the newest
    record of each lead in it: late records still replace or remove their lead,
    repeated records count once, an older record never returns.
    """
    store.ensure()

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_delivery(store, batch)

    stream = lead_stream(spark, source_dir, max_files_per_trigger)
    return _start(stream, handle, checkpoint, f"silver_{store.namespace}", available_now)


def _group_keys(silver: DataFrame) -> DataFrame:
    return with_calendar(silver).withColumn("account", F.col("account_last_touch")).select(*GOLD_KEY)


def _same_group(left: str, right: str) -> Column:
    cond = None
    for k in GOLD_KEY:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def apply_to_counts(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge a batch into the state and update only the daily groups it touches.

    The groups of the batch's leads before and after the merge are recounted
    from the new silver state; every other stored group keeps its row.
    Groups left without leads disappear.

    The groups that the leads may leave are stored before the state changes and
    dropped once the counts are stored.  A batch that is replayed after a stop
    finds them there, though the state no longer tells where its leads were.
    """
    ids = history.latest_state(batch).select("id")
    if store.exists(STATE_TABLE):
        left = _group_keys(history.silver_of_state(store.read(STATE_TABLE).join(ids, "id", "left_semi")))
        if store.exists(AFFECTED_TABLE):
            left = left.unionByName(store.read(AFFECTED_TABLE))
        store.replace(left.distinct(), AFFECTED_TABLE)
    silver = apply_delivery(store, batch)
    affected = _group_keys(history.silver_of_state(store.read(STATE_TABLE).join(ids, "id", "left_semi")))
    if store.exists(AFFECTED_TABLE):
        affected = affected.unionByName(store.read(AFFECTED_TABLE))
    affected = affected.distinct().alias("g")
    touched = with_calendar(silver).withColumn("account", F.col("account_last_touch")).alias("s")
    counts = daily_metrics(touched.join(affected, _same_group("s", "g"), "left_semi").select(*silver.columns))
    if store.exists(COUNTS_TABLE):
        kept = store.read(COUNTS_TABLE).alias("c").join(affected, _same_group("c", "g"), "left_anti")
        counts = kept.unionByName(counts)
    stored = store.replace(counts, COUNTS_TABLE)
    store.drop(AFFECTED_TABLE)
    return stored


def start_daily_counts_stream(spark: SparkSession, store: TableStore, source_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep daily lead, MQL and SAL counts current as lead records stream in."""
    store.ensure()

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_to_counts(store, batch)

    stream = lead_stream(spark, source_dir, max_files_per_trigger)
    return _start(stream, handle, checkpoint, f"daily_counts_{store.namespace}", available_now)


def start_contract_monitor(spark: SparkSession, store: TableStore, source_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running totals of the three contract rules over every incoming raw record.

    A streaming global aggregation in complete mode: the totals are kept in
    the checkpoint's state, and each micro-batch stores the current row.
    """
    store.ensure()
    stream = typed_uncleaned(lead_stream(spark, source_dir, max_files_per_trigger))
    totals = contract_counts(stream, contract_rules(key="id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, MONITOR_TABLE)

    return _start(totals, handle, checkpoint, f"contract_monitor_{store.namespace}", available_now,
                  output_mode="complete")
