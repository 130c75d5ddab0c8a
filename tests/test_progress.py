"""The progress log of a stream's outputs, with one of them stopped for a while."""

import os
import tempfile

from pulsegrid.plans import jobs
from pulsegrid.sources import tables
from pulsegrid.streaming import progress


def test_stopped_output_lags_alone(spark, sf001):
    work = tempfile.mkdtemp(prefix="progress-")
    records = tables.read_records(spark, f"{sf001}/stream_records.parquet")
    first, second = records.randomSplit([0.6, 0.4], 1)

    def report():
        found = progress.output_progress(progress.read_log(spark, f"{work}/progress"), records, jobs.OUTPUTS).collect()
        assert len(found) == 3 and all(r.rows_read + r.rows_waiting == records.count() for r in found)
        return {r.output: (r.rows_read, r.read_to) for r in found}

    assert set(report().values()) == {(0, None)}
    first.write.parquet(f"{work}/landing/first")
    jobs.feed_outputs(spark, f"{work}/landing/*", work)
    newest = lambda df: df.agg({"approximate_arrival_timestamp": "max"}).first()[0]
    part = first.count(), newest(first)
    assert report() == dict.fromkeys(jobs.OUTPUTS, part)
    second.write.parquet(f"{work}/landing/second")
    jobs.feed_outputs(spark, f"{work}/landing/*", work, ["view", "archive"])
    whole = records.count(), newest(records)
    assert report() == {"view": whole, "archive": whole, "aggregates": part}
    jobs.feed_outputs(spark, f"{work}/landing/*", work)
    assert report() == dict.fromkeys(jobs.OUTPUTS, whole)


def test_backlog_is_archived_in_steps(spark, sf001):
    work = tempfile.mkdtemp(prefix="flush-")
    records = tables.read_records(spark, f"{sf001}/stream_records.parquet").limit(2000)
    records.repartition(12).write.parquet(f"{work}/landing")
    source = tables.read_records(spark, f"{work}/landing", streaming=True, max_bytes_per_trigger=1 << 16)
    query = jobs.sinks.archive_raw(source, f"{work}/archive", f"{work}/checkpoint")
    query.awaitTermination()
    sizes = [p.numInputRows for p in query.recentProgress if p.numInputRows]
    assert len(sizes) > 2 and sum(sizes) == 2000
    assert jobs.sinks.read_archive(spark, f"{work}/archive").count() == 2000


def test_archive_step_fills_a_file_per_task(spark, sf001, monkeypatch):
    root = tempfile.mkdtemp(prefix="steps-")
    records = tables.read_records(spark, f"{sf001}/stream_records.parquet").limit(2000)
    records.repartition(16).write.parquet(f"{root}/stream_records.parquet")
    folder = f"{root}/stream_records.parquet"
    size = sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder) if name.endswith(".parquet"))
    runs = []
    archive = jobs.sinks.archive_raw
    monkeypatch.setattr(jobs.sinks, "archive_raw", lambda *args: runs.append(archive(*args)) or runs[-1])
    # Two steps' worth of records for the session's tasks.
    monkeypatch.setattr(jobs, "FLUSH_BYTES", size // (2 * int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1)
    assert jobs.archive_raw(spark, root).count() == spark.read.parquet(folder).dropDuplicates(["shard_id", "sequence_number"]).count()
    assert 2 <= len([p for p in runs[0].recentProgress if p.numInputRows]) <= 3
