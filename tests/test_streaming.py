"""Streaming jobs: several micro-batches, a restart from the checkpoint, and the batch answer at the end."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, sf_dir
from visitwise.plans import sql
from visitwise.streaming import jobs as S


def split_files(spark, path, folder, n, order, descending):
    """Write the table as ``n`` files, one folder each, written in turn (the stream reads the oldest
    file first), so micro-batches cut across patients, encounters and days."""
    df = spark.read.parquet(path)
    parts = df.withColumn("__part", (F.abs(F.xxhash64(*df.columns)) % n).cast("int"))
    sort = F.col(order).desc() if descending else F.col(order).asc()
    for i in range(n):
        out = os.path.join(folder, f"part-{i:02d}")
        parts.where(F.col("__part") == i).drop("__part").orderBy(sort).coalesce(1).write.parquet(out)
    return os.path.join(folder, "part-*", "*.parquet")


def run_twice(spark, job, source, tmp_path):
    """First a single micro-batch, then a restart from the same checkpoint that catches up."""
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    job(spark, source, sink=sink, checkpoint=ckpt, trigger={"once": True}, max_files=1)
    return job(spark, source, sink=sink, checkpoint=ckpt, max_files=1)


CASES = [
    ("appointment_ingest_stream", S.appointment_ingest_stream, "appointment", "loaded_at", False),
    ("patient_visit_totals_stream", S.patient_visit_totals_stream, "appointment", "appt_date", True),
    ("daily_completed_visits_stream", S.daily_completed_visits_stream, "appointment", "appt_date", True),
    ("appointment_change_stream", S.appointment_change_stream, "appointment_updates", "change_id", True),
]


@pytest.mark.parametrize("name,job,table,order,descending", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_matches_batch(spark, tmp_path, name, job, table, order, descending):
    folder = sf_dir("sf0.01")
    source = split_files(spark, os.path.join(folder, f"{table}.parquet"), str(tmp_path / "in"), 4, order, descending)
    got = run_twice(spark, job, source, tmp_path)
    assert_same_rows(got, duck_rows(sql.statement(name), folder))


def test_single_file_source(spark, tmp_path):
    folder = sf_dir("sf0.001")
    got = S.patient_visit_totals_stream(spark, os.path.join(folder, "appointment.parquet"), sink=str(tmp_path / "s"), checkpoint=str(tmp_path / "c"))
    assert_same_rows(got, duck_rows(sql.statement("patient_visit_totals_stream"), folder))


def test_reads_after_compaction_start_from_the_snapshot(spark, tmp_path):
    from visitwise.streaming.upsert_log import append_batch, compact, current_rows

    log = str(tmp_path / "log")
    frame = lambda *rows: spark.createDataFrame(rows, "month string, k int, v string")
    read = lambda: sorted(tuple(r) for r in current_rows(spark, log, ["month", "k"], frame(("", 0, "")).schema).collect())
    append_batch(frame(("a", 1, "old"), ("a", 2, "kept")), log, 0, partition_by=("month",))
    append_batch(frame(("a", 1, "new"), ("b", 1, "other")), log, 1, partition_by=("month",))
    before = read()
    assert before == [("a", 1, "new"), ("a", 2, "kept"), ("b", 1, "other")]
    compact(spark, log, ["month", "k"], frame(("", 0, "")).schema, partition_by=("month",))
    # The files of the covered batches are damaged on purpose: a reader that opened them would fail.
    for file in (tmp_path / "log").glob("month=*/batch_id=*/*.parquet"):
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(b"no parquet")
    assert read() == before
    append_batch(frame(("a", 2, "newest")), log, 2, partition_by=("month",))
    assert read() == [("a", 1, "new"), ("a", 2, "newest"), ("b", 1, "other")]


def test_streams_compact_their_logs(spark, tmp_path, monkeypatch):
    from visitwise.sources import snapshots
    from visitwise.streaming import upsert_log

    monkeypatch.setattr(upsert_log, "COMPACT_EVERY", 2)
    folder = sf_dir("sf0.001")
    for name, job, logs in (("daily_completed_visits_stream", S.daily_completed_visits_stream, ["patient_days", "days"]), ("patient_visit_totals_stream", S.patient_visit_totals_stream, ["."])):
        place = tmp_path / name
        source = split_files(spark, os.path.join(folder, "appointment.parquet"), str(place / "in"), 5, "appt_date", True)
        got = job(spark, source, sink=str(place / "sink"), checkpoint=str(place / "ckpt"), max_files=1)
        assert_same_rows(got, duck_rows(sql.statement(name), folder))
        for log in logs:
            assert snapshots.committed_versions(spark, str(place / "sink" / log / "_snapshots")) == [1, 2]


def test_ingest_keeps_no_row_state_and_writes_repeats_once(spark, tmp_path):
    rows = spark.read.parquet(os.path.join(sf_dir("odd"), "appointment.parquet"))
    for part in ("a", "b"):
        rows.coalesce(1).write.parquet(str(tmp_path / "in" / part))
    got = S.appointment_ingest_stream(spark, str(tmp_path / "in" / "*" / "*.parquet"), sink=str(tmp_path / "sink"), checkpoint=str(tmp_path / "ckpt"), max_files=1)
    assert_same_rows(got, [tuple(r) for r in rows.distinct().collect()])
    assert not (tmp_path / "ckpt" / "state").exists()
