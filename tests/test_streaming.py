"""Streaming jobs end with the same tables as the batch jobs, also across a restart."""

import os
import tempfile
import time

import pytest

from leadflow.operators.cleaning import build_silver
from leadflow.operators.metrics import daily_metrics
from leadflow.streaming import jobs
from leadflow.sources.store import TableStore
from tests.compare import normalized
from tests.fixtures import CONTRACT_BREAKERS_CSV, FUNNEL_CSV, raw_funnel_df


@pytest.fixture()
def landing(spark):
    """The made-up fixture records written as four files, a few records each."""
    folder = os.path.join(tempfile.mkdtemp(prefix="leadflow-stream-", dir="/tmp"), "landing")
    raw = raw_funnel_df(spark, FUNNEL_CSV, CONTRACT_BREAKERS_CSV)
    raw.repartitionByRange(4, "received_at").write.parquet(folder)
    return raw, folder


def _checkpoint(folder: str, name: str) -> str:
    return os.path.join(os.path.dirname(folder), name)


def test_silver_stream_equals_batch_silver(spark, landing):
    raw, folder = landing
    store = TableStore(spark, "stream_silver").ensure()
    q = jobs.start_silver_stream(spark, store, folder, _checkpoint(folder, "ck"), max_files_per_trigger=1)
    q.awaitTermination()
    assert normalized(store.read(jobs.SILVER_TABLE).collect()) == normalized(build_silver(raw).collect())


def test_restart_from_checkpoint(spark, landing):
    raw, folder = landing
    store = TableStore(spark, "stream_restart").ensure()
    ck = _checkpoint(folder, "ck_restart")
    first = jobs.start_silver_stream(spark, store, folder, ck, max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 300
    while len(first.recentProgress) < 2 and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    second = jobs.start_silver_stream(spark, store, folder, ck, max_files_per_trigger=1)
    second.awaitTermination()
    assert normalized(store.read(jobs.SILVER_TABLE).collect()) == normalized(build_silver(raw).collect())


def test_daily_counts_stream_equals_batch(spark, landing):
    raw, folder = landing
    store = TableStore(spark, "stream_counts").ensure()
    q = jobs.start_daily_counts_stream(spark, store, folder, _checkpoint(folder, "ck_counts"), max_files_per_trigger=1)
    q.awaitTermination()
    want = daily_metrics(build_silver(raw))
    got = store.read(jobs.COUNTS_TABLE).select(*want.columns)
    assert normalized(got.collect()) == normalized(want.collect())


def test_contract_monitor_totals(spark, landing):
    _, folder = landing
    store = TableStore(spark, "stream_monitor").ensure()
    q = jobs.start_contract_monitor(spark, store, folder, _checkpoint(folder, "ck_monitor"), max_files_per_trigger=1)
    q.awaitTermination()
    row = store.read(jobs.MONITOR_TABLE).collect()[0]
    assert (row.null_ids, row.temporal_errors, row.domain_errors) == (1, 2, 2)


@pytest.mark.parametrize("stopped_before", [jobs.AFFECTED_TABLE, jobs.STATE_TABLE, jobs.SILVER_TABLE, jobs.COUNTS_TABLE])
def test_counts_after_a_stop_and_replay(spark, monkeypatch, stopped_before):
    # Made-up records: the second batch moves L1 to another account and takes L2 out.
    first = "id,lead_created_date,account_last_touch\nL1,2024-03-05T12:00:00,acme\nL2,2024-03-05T12:00:00,acme\nL3,2024-03-05T12:00:00,acme\n"
    second = "id,lead_created_date,account_last_touch,mql_created_date\nL1,2024-03-05T13:00:00,other,\nL2,2024-03-05T13:00:00,acme,2024-03-01T12:00:00\n"
    template = raw_funnel_df(spark, FUNNEL_CSV).schema

    def batch(text):
        names, *lines = [line.split(",") for line in text.splitlines()]
        return spark.createDataFrame([tuple(dict(zip(names, line)).get(c) or None for c in template.names) for line in lines], template)

    store = TableStore(spark, f"replay_{stopped_before}").ensure()
    jobs.apply_to_counts(store, batch(first))

    def stopping(replace):
        def run(df, table, *args, **kwargs):
            if table == stopped_before:
                raise KeyboardInterrupt
            return replace(df, table, *args, **kwargs)
        return run

    monkeypatch.setattr(store, "replace", stopping(store.replace))
    monkeypatch.setattr(store, "replace_partitions", stopping(store.replace_partitions))
    with pytest.raises(KeyboardInterrupt):
        jobs.apply_to_counts(store, batch(second))
    monkeypatch.undo()
    counts = jobs.apply_to_counts(store, batch(second))
    assert sorted((r.account, r.qtd_leads) for r in counts.collect()) == [("acme", 1), ("other", 1)]
