"""Named row counts published from inside a plan.

``observe`` attaches a metric to a DataFrame that Spark fills in while the
plan runs, without an extra job. The node also ends a chain of projections:
Catalyst does not move filters below it, so a filter on a parsed field is
evaluated on the computed column instead of being rewritten into the parse
expression (which would run the JSON parse once per field reference).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def counted(df: DataFrame, name: str, *metrics: Column) -> DataFrame:
    """``df`` with an observed metric ``<name>_<id>``: its row count plus ``metrics``.

    The suffix keeps names unique when one plan holds the stage twice.
    """
    label = f"{name}_{uuid.uuid4().hex[:8]}"
    return df.observe(label, F.count(F.lit(1)).alias("rows"), *metrics)
