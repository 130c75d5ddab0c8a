import os

import pyarrow.parquet as pq
from pyspark.sql import types as T

from pulsegrid import schemas


def table_path(root, name):
    return os.path.join(root, f"{name}.parquet")


def records_rows(root):
    """stream_records as Python rows: (arrival, partition_key, shard_id, sequence_number, data)."""
    t = pq.read_table(table_path(root, "stream_records"))
    cols = [t.column(c).to_pylist() for c in t.column_names]
    return list(zip(*cols))


def make_records(spark, payloads, start_ms=1_749_880_800_000):
    """Envelope rows around the given payload bytes, one per shard-0 sequence number."""
    import datetime as dt

    rows = []
    for i, p in enumerate(payloads):
        arrival = dt.datetime.fromtimestamp((start_ms + i * 1000) / 1000, tz=dt.timezone.utc)
        data = p if isinstance(p, (bytes, bytearray)) else p.encode("utf-8")
        rows.append((arrival, "k", "shardId-000000000000", str(1000 + i), bytearray(data)))
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a == b:
        return True
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


DOUBLE = T.DoubleType()
