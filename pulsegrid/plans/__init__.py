"""End-to-end jobs over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding ``stream_records``,
``sensor_aggregates``, ``view_refreshes``, ``scan_states`` and
``stream_metrics`` (one ``<name>.parquet`` each) and returns a DataFrame.
"""
