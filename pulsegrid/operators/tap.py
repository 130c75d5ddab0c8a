"""Observe a flow without changing it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def debug_tap(df: DataFrame, label: str = "aggregate") -> DataFrame:
    """``df`` unchanged; each row is printed by the executor that produces it.

    Rows pass through as Arrow batches, so nothing is collected to the driver.
    For a named count, use :func:`pulsegrid.functions.metrics.counted`.
    """

    # Defined here so it ships to the Python workers by value.
    def print_batches(batches):
        for batch in batches:
            for row in batch.to_pylist():
                print(f"{label} {row}")
            yield batch

    return df.mapInArrow(print_batches, df.schema)
