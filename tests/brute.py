"""Row-by-row Python versions of the window and lateness jobs."""

from collections import defaultdict

from tests import model
from tests.helpers import records_rows


def readings(root):
    """Accepted readings, each record once: dicts with event_ms and arrival_ms."""
    out = {}
    for arrival, _pk, shard, seq, data in records_rows(root):
        if (shard, seq) in out:
            continue
        err, r = model.cold_parse(bytes(data))
        if err is not None:
            continue
        arrival_ms = int(arrival.timestamp() * 1000)
        ms, source = model.event_time_ms(r["timestamp"], arrival_ms)
        out[(shard, seq)] = dict(r, shard_id=shard, sequence_number=seq, arrival_ms=arrival_ms,
                                 event_ms=ms, source=source)
    return list(out.values())


def window_end(ms, size=60000):
    return ms - ms % size + size


def tumbling(rows):
    acc = defaultdict(lambda: [0.0, 0.0, 0])
    for r in rows:
        a = acc[(r["sensor_id"], window_end(r["event_ms"]))]
        a[0] += r["temperature"]
        a[1] += r["air_quality_index"]
        a[2] += 1
    return {k: (t / n, q / n, n) for k, (t, q, n) in acc.items()}


def replay(rows, delay=10000):
    """(shard, seq) -> (window_end, watermark or None, late) in arrival order."""
    order = sorted(rows, key=lambda r: (r["arrival_ms"], r["shard_id"], int(r["sequence_number"])))
    best = None
    out = {}
    for r in order:
        wm = None if best is None else best - delay
        end = window_end(r["event_ms"])
        out[(r["shard_id"], r["sequence_number"])] = (end, wm, wm is not None and end <= wm)
        best = r["event_ms"] if best is None else max(best, r["event_ms"])
    return out
