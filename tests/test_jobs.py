"""Jobs that write tables: reruns replace rather than append, merges are idempotent,
and parameters are validated."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from carewatch.plans import feed, geofence, inactivity, ingest, registry
from carewatch.sources.versions import read_latest, versions


def _rows(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_ingest_rerun_replaces(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = {r.outcome: r.n_rows for r in ingest.ingest_log(spark, small_dir, out).collect()}
    decoded_once = _rows(read_latest(spark, f"{out}/decoded"))
    second = {r.outcome: r.n_rows for r in ingest.ingest_log(spark, small_dir, out).collect()}
    assert first == second
    assert _rows(read_latest(spark, f"{out}/decoded")) == decoded_once
    assert versions(spark, f"{out}/decoded") == [1, 2]
    assert first["decoded"] == ingest.uplink_decode(spark, small_dir).count()
    assert first["rejected"] == ingest.uplink_rejects(spark, small_dir).count()


def test_registry_reload_replaces(spark, small_dir, tmp_path):
    out = str(tmp_path / "registries")
    once = _rows(registry.load_registries(spark, small_dir, out))
    assert _rows(registry.load_registries(spark, small_dir, out)) == once
    for r in registry.load_registries(spark, small_dir, out).collect():
        assert r.n_lines == r.n_kept + r.n_rejected


def test_alarm_store_merge_twice_changes_nothing(spark, small_dir, tmp_path):
    store = feed.AlarmStore(spark, str(tmp_path / "store"))
    keyed_g, keyed_i = feed.keyed_alarms(spark, small_dir)
    store.merge(keyed_g)
    once = _rows(store.merge(keyed_i))
    assert _rows(store.merge(keyed_g.where(F.col("alarm_time") % 2 == 0))) == once
    assert len(once) == store.current().select("alarm_key").distinct().count()


def test_jobs_write_the_envelopes(spark, small_dir, tmp_path):
    g_alarms = geofence.run_geofence_job(spark, small_dir, str(tmp_path / "g"), "600")
    assert _rows(g_alarms) == _rows(geofence.g.geofence_envelope(geofence.geofence_alarms(spark, small_dir)))
    i_alarms = inactivity.run_inactivity_job(spark, small_dir, str(tmp_path / "i"))
    assert i_alarms.count() == inactivity.inactivity_alarms(spark, small_dir).count()
    for table in ("registry_rejects", "uplink_rejects", "alarms"):
        assert read_latest(spark, str(tmp_path / "i" / table)).columns


@pytest.mark.parametrize("bad", [0, -600, 1.5, "ten", None, True])
def test_geofence_interval_is_validated(spark, small_dir, tmp_path, bad):
    with pytest.raises(ValueError):
        geofence.run_geofence_job(spark, small_dir, str(tmp_path / "x"), bad)


def test_inactivity_parameters_are_validated(spark, small_dir, tmp_path):
    with pytest.raises(ValueError):
        inactivity.run_inactivity_job(spark, small_dir, str(tmp_path / "x"), timeout_s=5000)


def test_alarm_store_keeps_content_across_runs(spark, small_dir, tmp_path):
    keyed_g, keyed_i = feed.keyed_alarms(spark, small_dir)
    feed.AlarmStore(spark, str(tmp_path / "store")).merge(keyed_g)
    reopened = feed.AlarmStore(spark, str(tmp_path / "store"))
    assert _rows(reopened.current()) == _rows(feed.AlarmStore(spark, str(tmp_path / "other")).merge(keyed_g))
    assert reopened.merge(keyed_i).count() == keyed_g.select("alarm_key").distinct().count() + keyed_i.count()
