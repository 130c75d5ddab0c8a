"""pulsegrid: Spark-native analytics for sensor telemetry streams.

Raw stream records (JSON payloads with shard metadata) become typed readings,
per-sensor event-time window averages, an incrementally refreshed view of live
readings, a compressed raw archive, and monitoring reports. Every operator is a
function from DataFrame to DataFrame built from Spark's built-in expressions, so
the same code serves batch backfills and Structured Streaming queries.
"""

from pulsegrid.session import prepare_session

__all__ = ["prepare_session"]
