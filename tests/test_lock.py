"""Overlapping refreshes are serialised by the refresh lock."""

import threading
import time

import pytest

from leadflow.plans.gold import REFRESH_LOCK, refresh_exclusive
from leadflow.sources.store import TableStore
from tests.compare import normalized, stored_names
from tests.fixtures import FUNNEL_CSV, expected_gold, raw_funnel_df, raw_metas_df


def test_two_overlapping_refreshes_end_consistent(spark):
    store = TableStore(spark, "lock_refresh").ensure()
    raw, goals = raw_funnel_df(spark, FUNNEL_CSV), raw_metas_df(spark)
    errors, results = [], []

    def run():
        try:
            results.append(normalized(refresh_exclusive(store, raw, goals, wait_seconds=600).collect()))
        except Exception as err:
            errors.append(err)

    threads = [threading.Thread(target=run) for _ in range(2)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert not errors
    assert results == [normalized(expected_gold())] * 2
    assert normalized(store.read("tb_delivery_metrics").collect()) == normalized(expected_gold())
    assert not store.exists(REFRESH_LOCK)
    assert stored_names(store) == ["clean_funnel", "tb_delivery_metrics"]
