"""Rewrites of the aggregate table while a stream, repairs and readers use it."""

import os
import tempfile

import pytest

from pulsegrid import schemas
from pulsegrid.plans import jobs
from pulsegrid.sinks import tables as sinks
from pulsegrid.sources import tables


class Table:
    """An aggregate table fed by a stream over a landing folder."""

    def __init__(self, spark):
        self.spark, self.work, self.landed = spark, tempfile.mkdtemp(prefix="compaction-"), 0
        self.target = f"{self.work}/aggre gates"

    def frame(self, *rows):
        return self.spark.createDataFrame(list(rows), schemas.AGGREGATE)

    def stream(self, *rows):
        self.landed += 1
        self.frame(*rows).coalesce(1).write.parquet(f"{self.work}/landing/day={self.landed}")
        source = self.spark.readStream.schema(schemas.AGGREGATE).parquet(f"{self.work}/landing/*")
        sinks.append_aggregates(source, self.target, f"{self.work}/checkpoint").awaitTermination()

    def rows(self):
        stored = sorted(map(tuple, tables.read_aggregates(self.spark, self.target).collect()))
        sinks.publish_aggregates(self.spark, self.target, "compaction_test")
        assert sorted(map(tuple, self.spark.table("compaction_test").collect())) == stored
        return stored


def test_stream_repair_and_compaction_take_turns(spark):
    table = Table(spark)
    table.frame(("old", 1.0, 1.0, 1, 60_000)).write.parquet(table.target)
    table.stream(("a", 1.0, 10.0, 1, 60_000), ("a", 4.0, 40.0, 2, 60_000), ("a", 4.0, 40.0, 2, 60_000), ("b", 0.1, 0.7, 3, 60_000))
    merged = [("a", 3.0, 30.0, 3, 60_000), ("b", 0.1, 0.7, 3, 60_000), ("old", 1.0, 1.0, 1, 60_000)]
    assert len(table.rows()) == 5
    assert sinks.compact_aggregates(spark, table.target) and table.rows() == merged
    assert not sinks.compact_aggregates(spark, table.target) and table.rows() == merged

    # Later rows are read on top; a revised window hides what is appended for it, before and after a rewrite.
    sinks.revise_aggregates(table.frame(("b", 5.0, 5.0, 5, 60_000)), table.target)
    table.stream(("c", 2.0, 2.0, 2, 120_000), ("b", 9.0, 9.0, 9, 60_000))
    expected = [merged[0], ("b", 5.0, 5.0, 5, 60_000), ("c", 2.0, 2.0, 2, 120_000), merged[2]]
    assert table.rows() == expected
    assert sinks.compact_aggregates(spark, table.target) and table.rows() == expected
    # A row equal to the stored one is its replay; any other is a further partial result.
    table.stream(("b", 7.0, 7.0, 7, 60_000), ("a", 3.0, 30.0, 3, 60_000))
    assert sinks.compact_aggregates(spark, table.target) and table.rows() == expected
    table.stream(("a", 6.0, 60.0, 3, 60_000))
    assert sinks.compact_aggregates(spark, table.target)
    assert table.rows() == [("a", 4.5, 45.0, 6, 60_000), *expected[1:]]
    sinks.revise_aggregates(table.frame(("a", 8.0, 8.0, 8, 60_000)), table.target)
    assert table.rows() == [("a", 8.0, 8.0, 8, 60_000), *expected[1:]]


def test_files_taken_in_are_not_opened(spark):
    table = Table(spark)
    for i in range(3):
        table.stream((f"s{i}", 1.0, 1.0, 1, 60_000))
    before = table.rows()
    assert sinks.compact_aggregates(spark, table.target)
    # Made-up damage: a reader that opened one of the small files would fail.
    for name in os.listdir(table.target):
        if name.startswith("part-"):
            with open(f"{table.target}/{name}", "r+b") as file:
                file.write(b"broken")
                file.seek(-8, os.SEEK_END)
                file.write(b"\0" * 8)
    assert sorted(map(tuple, tables.read_aggregates(spark, table.target).collect())) == before
    data = tables.newest_compaction(spark, table.target).data
    assert len([f for f in os.listdir(data) if f.startswith("part-")]) == 1


def test_interrupted_and_rival_rewrites_change_nothing(spark, monkeypatch):
    table = Table(spark)
    table.stream(("a", 1.0, 1.0, 1, 60_000), ("a", 2.0, 2.0, 1, 60_000))
    before = table.rows()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "write_once", stop)
        sinks.compact_aggregates(spark, table.target)
    assert table.rows() == before
    assert sinks.compact_aggregates(spark, table.target)
    with pytest.raises(Exception, match="1.json"):
        tables.write_once(spark, f"{table.target}/_compacted/1.json", "{}")
    assert table.rows() == [("a", 1.5, 1.5, 2, 60_000)]


def test_backfill_leaves_open_windows_to_the_stream(spark, sf001):
    table = Table(spark)
    table.stream(("a", 1.0, 1.0, 1, 60_000))
    records = tables.read_records(spark, f"{sf001}/stream_records.parquet")
    jobs.backfill_windows(spark, records, table.target)
    newest = max(r[4] for r in table.rows())
    late = ("late", 1.0, 1.0, 1, newest + 60_000)
    table.stream(late)
    assert late in table.rows() and len(set(r[:1] + r[4:] for r in table.rows())) == len(table.rows())
