"""Values of the feed reports that have no SQL statement: the preview and the approximate figures."""

from __future__ import annotations

from collections import defaultdict

from carewatch.plans import ingest


def test_preview_holds_the_first_ten_positions_of_each_batch(spark, tables_dir):
    batches = defaultdict(list)
    for r in ingest.uplink_decode(spark, tables_dir).select("seq", "arrival_ts", "device_id", "app_id").collect():
        batches[int(r.arrival_ts.timestamp()) // 600].append((r.seq, r.device_id, r.app_id))
    want = {(batch, *row) for batch, rows in batches.items() for row in sorted(rows)[:10]}
    got = [(r.batch_id, r.seq, r.device_id, r.app_id) for r in ingest.batch_preview(spark, tables_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_approximate_devices_are_within_five_percent(spark, tables_dir):
    exact = {(r.app_id, r.day): r.n_devices for r in ingest.app_traffic_daily(spark, tables_dir).collect()}
    found = {(r.app_id, r.day): r.n_devices_est
             for r in ingest.daily_active_devices_approx(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(0.05 * n, 0.5) for k, n in exact.items())


def test_lag_quantiles_have_the_right_rank(spark, small_dir):
    from carewatch.operators.traffic import _with_lag
    lags = defaultdict(list)
    for r in _with_lag(ingest.uplink_decode(spark, small_dir)).select("app_id", "lag_s").collect():
        lags[r.app_id].append(r.lag_s)
    report = ingest.arrival_lag_quantiles(spark, small_dir).collect()
    assert {r.app_id for r in report} == set(lags)
    for r in report:
        values = [v for v in lags[r.app_id] if v is not None]
        assert r.n_messages == len(lags[r.app_id])
        for share, value in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            slack = 0.01 * len(values) + 1
            assert below - slack <= share * len(values) <= upto + slack
