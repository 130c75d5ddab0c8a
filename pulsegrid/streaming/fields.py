"""Typed columns of the stored view for payload keys that devices start to send.

A stream over the view's own files notes every field with the type of its values. The
note is a set, so a repeated batch adds nothing, and neither order nor the size of
batches matters. A noted field is a column of the view for all records, whenever they
arrived: it is read from the payload that the view keeps, so no stored file is written
again when a new key appears or a field's type changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid import schemas
from pulsegrid.functions.payload import is_number_type, json_type
from pulsegrid.sinks import tables as sinks
from pulsegrid.sources.tables import path_exists
from pulsegrid.streaming.hot_path import read_view

# Keys that the view has columns for from the start.
KNOWN_KEYS = ["sensor_id", "temperature", "humidity", "air_quality_index", "timestamp"]

FIELDS_SCHEMA = "field string, field_type string"
COLUMN_TYPES = {"number": "double", "string": "string", "boolean": "boolean", "json": "variant"}


def _members(payload: Column) -> Column:
    """Top-level members of a payload as a map; NULL unless it is an object."""
    return F.try_variant_get(payload, "$", "map<string,variant>")


def _type_of(value: Column) -> Column:
    """``number``, ``string``, ``boolean`` or ``json``; NULL for a JSON null."""
    name = json_type(value)
    kind = F.when(is_number_type(name), "number").when(name == "STRING", "string").when(name == "BOOLEAN", "boolean")
    return F.when(name != "VOID", F.coalesce(kind, F.lit("json")))


def payload_fields(view: DataFrame) -> DataFrame:
    """``(field, field_type)``: the other keys of the view's payloads, with each type that their values have."""
    members = view.select(F.explode(F.map_entries(_members(F.col("raw_payload")))).alias("m"))
    found = members.select(F.col("m.key").alias("field"), _type_of(F.col("m.value")).alias("field_type"))
    return found.where(F.col("field_type").isNotNull() & ~F.col("field").isin(KNOWN_KEYS)).distinct()


def note_fields(spark: SparkSession, view: str, fields: str, checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Note the fields of records that were added to the stored view since the last run."""

    def note(rows: DataFrame, _batch: int) -> None:
        found = payload_fields(rows)
        if path_exists(spark, fields):
            found = found.join(spark.read.schema(FIELDS_SCHEMA).parquet(fields), ["field", "field_type"], "left_anti")
        found.coalesce(1).write.mode("append").parquet(fields)

    stored = spark.readStream.schema(schemas.VIEW_DDL).parquet(view)
    return sinks._trigger(stored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(note), trigger).start()


def field_types(spark: SparkSession, fields: str) -> dict[str, str]:
    """Each noted field with its column's type: that of all its values, else ``json``."""
    if not path_exists(spark, fields):
        return {}
    kinds = spark.read.schema(FIELDS_SCHEMA).parquet(fields).groupBy("field").agg(F.collect_set("field_type").alias("kinds"))
    kind = F.when(F.size("kinds") == 1, F.get("kinds", F.lit(0))).otherwise("json")
    return {r.field: r.kind for r in kinds.select("field", kind.alias("kind")).orderBy("field").collect()}


def column_name(field: str, taken: list[str]) -> str:
    """The field's own name, after ``payload_`` where the view has a column of that name already."""
    while field.lower() in taken:
        field = f"payload_{field}"
    return field


def grown_view(spark: SparkSession, view: str, types: dict[str, str]) -> DataFrame:
    """The stored view with a typed column for each of the fields ``types``, NULL where a record has no value.

    Names compare exactly. If two differ in case alone, set ``spark.sql.caseSensitive`` to select them.
    """
    stored = read_view(spark, view)
    own = [F.col(c) for c in stored.columns]
    taken = [c.lower() for c in stored.columns]

    def column(field: str, kind: str) -> Column:
        value = F.try_element_at("_members", F.lit(field))
        typed = F.when(_type_of(value).isNotNull(), value) if kind == "json" else F.try_variant_get(value, "$", COLUMN_TYPES[kind])
        return typed.alias(column_name(field, taken))

    members = stored.select(*own, _members(F.col("raw_payload")).alias("_members"))
    return members.select(*own, *(column(field, kind) for field, kind in types.items()))


def field_values(view: DataFrame, types: dict[str, str]) -> DataFrame:
    """The columns of ``grown_view`` for the fields ``types`` as rows, one for each record and value."""
    first = len(view.columns) - len(types)
    plain = view.toDF(*view.columns[:first], *(f"_{i}" for i in range(len(types))))
    entry = lambda field, kind, value: F.struct(F.lit(field).alias("field"), F.lit(kind).alias("field_type"), value.cast("variant").alias("value"))
    entries = [entry(field, kind, F.col(f"_{i}")) for i, (field, kind) in enumerate(types.items())]
    values = plain.select("shard_id", "sequence_number", F.explode(F.array(*entries or [entry("", "", F.lit(None))])).alias("e"))
    return values.select("shard_id", "sequence_number", "e.*").where(F.col("value").isNotNull())
