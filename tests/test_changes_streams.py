"""Correction feed, deduplication and streaming jobs, including restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from crashframe import catalog
from crashframe.operators import changes as CH
from crashframe.operators import dedupe as D
from crashframe.plans import job as J
from crashframe.session import settings
from crashframe.streaming import changelog
from crashframe.streaming import jobs as ST
from crashframe.streaming import versioned


def _sorted(df):
    return sorted(rows_of(df), key=repr)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_upsert_same_in_any_order_and_replay(spark, folder):
    acc = catalog.raw_accidents(spark, folder)
    upd = catalog.raw_updates(spark, folder)
    once = _sorted(CH.apply_changes(acc, upd))
    replayed = _sorted(CH.apply_changes(acc, upd.unionByName(upd)))
    assert once == replayed
    halves = upd.randomSplit([0.5, 0.5], seed=3)
    later_first = CH.apply_changes(CH.apply_changes(acc, halves[1]), halves[0].unionByName(halves[1]))
    assert _sorted(later_first) == once


def test_reports_without_changes_stay_in_their_tasks(spark, folder):
    upd = catalog.raw_updates(spark, folder).limit(50).localCheckpoint()
    home = catalog.raw_accidents(spark, folder).repartition(5).withColumn("description", F.spark_partition_id().cast("string")).localCheckpoint()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        found = CH.apply_changes(home, upd).withColumn("task", F.spark_partition_id().cast("string")).join(F.broadcast(upd.select("id")), "id", "left_anti")
        assert found.where("task = description").count() > 0.99 * found.count() > 0


@pytest.mark.parametrize("marks", [1, 64, CH.MARKS])
def test_rows_without_listed_ids(spark, monkeypatch, marks):
    monkeypatch.setattr(CH, "MARKS", marks)
    rows = spark.createDataFrame([(None, 0), *((f"A-{i % 300}", i) for i in range(600))], "id string, n int")
    listed = spark.createDataFrame([(None,), *((f"A-{i}",) for i in range(0, 400, 7))], "id string")
    left = CH.without_ids(rows, listed)
    assert left.columns == ["id", "n"]
    assert sorted(r.n for r in left.collect()) == sorted([0, *(i for i in range(600) if i % 300 % 7)])


def test_delete_and_older_change(spark):
    from crashframe.sources.tables import ACCIDENT_SCHEMA, UPDATE_SCHEMA

    names = [f.name for f in ACCIDENT_SCHEMA.fields]

    def acc_row(i, sev):
        return tuple({"id": i, "severity": sev, "source": "FeedA", "country": "US"}.get(n) for n in names)

    acc = spark.createDataFrame([acc_row("A-1", 1), acc_row("A-1", 1), acc_row("A-2", 2), acc_row("A-3", 3)],
                                ACCIDENT_SCHEMA)
    upd_names = [f.name for f in UPDATE_SCHEMA.fields]
    import datetime as dt

    def ch(uid, op, i, t, sev=None):
        v = {"update_id": uid, "op": op, "received_at": dt.datetime(2024, 1, 1, t), "id": i, "severity": sev}
        return tuple(v.get(n) for n in upd_names)

    upd = spark.createDataFrame(
        [ch(1, "update", "A-1", 5, 4), ch(2, "update", "A-1", 3, 9),   # the older change loses
         ch(3, "delete", "A-2", 1), ch(4, "insert", "A-9", 2, 2), ch(4, "insert", "A-9", 2, 2)],
        UPDATE_SCHEMA,
    ).withColumn("received_at", F.col("received_at").cast("timestamp"))
    got = {r.id: r.severity for r in CH.apply_changes(acc, upd).collect()}
    assert got == {"A-1": 4, "A-3": 3, "A-9": 2}
    hist = {(r.id, r.version): r for r in CH.version_history(upd).collect()}
    assert hist[("A-1", 1)].update_id == 2 and hist[("A-1", 2)].update_id == 1
    assert hist[("A-1", 1)].valid_to == hist[("A-1", 2)].valid_from and hist[("A-1", 2)].is_current
    assert not hist[("A-2", 1)].is_current and hist[("A-9", 1)].is_current
    assert len(hist) == 4


def test_deduplicate_is_idempotent_and_keeps_conflicts(spark, folder):
    raw = catalog.raw_accidents(spark, folder)
    once = D.deduplicate(raw)
    assert once.count() == D.deduplicate(once).count()
    dup = {r.id: (r.n_rows, r.n_versions) for r in D.duplicate_ids(raw).collect()}
    conflicting = [i for i, (_, v) in dup.items() if v > 1]
    kept_ids = once.where(F.col("id").isin(conflicting)).groupBy("id").count().collect()
    assert all(r["count"] == dup[r.id][1] for r in kept_ids)


def _split_table(spark, source, folder, name, parts, seed=5):
    """Write a table as several files in ``folder`` (rows split at random)."""
    df = spark.read.parquet(source)
    pieces = df.randomSplit([1.0] * parts, seed=seed)
    for i, piece in enumerate(pieces):
        staging = f"{folder}/staging_{name}_{i}"
        piece.coalesce(1).write.parquet(staging)
        part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
        shutil.copy(f"{staging}/{part}", f"{folder}/feed/{name}_{i:03d}.parquet")


def test_streams_survive_restarts_and_match_batch(spark, folder):
    base = tempfile.mkdtemp(prefix="streams-")
    os.makedirs(f"{base}/feed")
    _split_table(spark, f"{folder}/accidents.parquet", base, "accidents", 3)
    _split_table(spark, f"{folder}/accident_updates.parquet", base, "accident_updates", 3)
    feed = f"{base}/feed"

    # Temporal counts: two runs over the same files count each row once.
    for _ in range(2):
        ST.run_temporal_counts(ST.accident_stream(spark, feed, max_files=1), f"{base}/tc", f"{base}/tc_ckpt")
    got = _sorted(ST.read_versions(spark, f"{base}/tc", ST.LONG_SCHEMA))
    assert got == _sorted(catalog.temporal_bundle(spark, folder))

    ST.run_top_states(ST.accident_stream(spark, feed), f"{base}/ts", f"{base}/ts_ckpt")
    assert [tuple(r) for r in ST.read_versions(spark, f"{base}/ts", "state string, Total_Accidents bigint")
            .orderBy(F.desc("Total_Accidents"), "state").collect()] == \
        [tuple(r) for r in catalog.top_states(spark, folder).collect()]

    ST.run_hourly_counts(ST.accident_stream(spark, feed), f"{base}/hc", f"{base}/hc_ckpt")
    hourly = ST.read_hourly(spark, f"{base}/hc")
    assert _sorted(hourly) == _sorted(catalog.streaming_hourly_counts(spark, folder))
    assert hourly.agg(F.sum("Total_Accidents")).first()[0] == catalog.ingest_profile(spark, folder).first().clean_rows
    assert versioned.versions(spark, f"{base}/tc") == [1, 2]  # the last one and the one before

    # Dedupe: a second run over the same files passes nothing new.
    for _ in range(2):
        ST.run_dedupe_updates(ST.update_stream(spark, feed), f"{base}/dd", f"{base}/dd_ckpt")
    dedup = spark.read.parquet(f"{base}/dd")
    assert dedup.count() == dedup.select("update_id").distinct().count()
    assert dedup.count() == catalog.raw_updates(spark, folder).select("update_id").distinct().count()

    # Upsert in three batches equals the batch merge.
    changelog.create(catalog.raw_accidents(spark, folder), f"{base}/cur")
    ST.run_upsert(ST.update_stream(spark, feed), f"{base}/cur", f"{base}/cur_ckpt")
    assert _sorted(changelog.read(spark, f"{base}/cur")) == _sorted(catalog.upsert_corrections(spark, folder))

    # The stored version history, fed in three batches twice, equals the batch history.
    for _ in range(2):
        ST.run_history(ST.update_stream(spark, feed), f"{base}/hist", f"{base}/hist_ckpt")
    batch_history = CH.version_history(catalog.raw_updates(spark, folder))
    assert _sorted(ST.read_history(spark, f"{base}/hist").select(*batch_history.columns)) == _sorted(batch_history)

    # Incremental metrics over three batches equal the batch job.
    ST.run_incremental_metrics(ST.accident_stream(spark, feed), f"{base}/ds", f"{base}/counts", f"{base}/im_ckpt")
    job_target = tempfile.mkdtemp(prefix="job-")
    J.run_job(spark, f"{folder}/accidents.parquet", job_target)
    assert _sorted(J.read_metrics(spark, f"{base}/ds")) == _sorted(J.read_metrics(spark, job_target))


def test_sequence_by_key_splits_a_hot_key(spark):
    import random

    from pyspark.sql import Window

    from crashframe.operators.changes import sequence_by_key

    # Made-up feed: one key holds most rows, with ties on the first order column.
    rng = random.Random(1)
    rows = [("HOT", rng.randint(0, 500), i) for i in range(3000)]
    rows += [(f"k{i % 50}", rng.randint(0, 500), 10**5 + i) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, t long, u long")
    got = sequence_by_key(df, "id", ["t", "u"], partitions=16)
    w = Window.partitionBy("id").orderBy("t", "u")
    ref = (df.withColumn("seq", F.row_number().over(w)).withColumn("next_t", F.lead("t").over(w))
           .withColumn("key_rows", F.count(F.lit(1)).over(Window.partitionBy("id"))))
    cols = ["id", "t", "u", "seq", "next_t", "key_rows"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, ref.select(*cols).collect()))
