"""Prepare a corpus of documents for training: judge, de-duplicate, decontaminate and encode.

Each stage takes the documents that the stage before it kept and returns the
documents that it keeps; the last one returns tokens. ``run`` applies them all and
stores every stage's result in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import common, quality, simhash, suffix_repeats, tokens, winnowing
from pulsegrid.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the basic checks or read unlike their language."""
    common.prepare(spark)
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    common.prepare(spark)
    return simhash.keep_first(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 400 bytes or more that also stand elsewhere out of all documents."""
    common.prepare(spark)
    # Other columns go by their place, so none is mistaken for one that is added.
    cut = suffix_repeats.remove_repeats(docs.toDF(*("text" if c == "text" else f"_{i}" for i, c in enumerate(docs.columns))))
    changed = F.col("n_removed") > 0
    # A cut through a character leaves a broken one, which goes too.
    cut = cut.withColumn("text", F.when(changed, suffix_repeats.readable("kept")).otherwise(F.col("text")))
    columns = {c: F.col("text" if c == "text" else f"_{i}") for i, c in enumerate(docs.columns)}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("text")).otherwise(columns["n_chars"]).cast("long")
    return cut.select(*(column.alias(c) for c, column in columns.items()))


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    common.prepare(spark)
    return winnowing.without_items(docs, common.read_documents(spark, root, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode each text, and say whether its ids decode to it again."""
    common.prepare(spark)
    ranks = tokens.rank_file()
    encoded = docs.select("doc_id", "lang", "source", "text", tokens.token_ids(spark, "text", ranks).alias("ids"))
    restored = tokens.decoded(spark, "ids", ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", restored.alias("restored"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` in ``root``; the encoded documents."""
    docs = common.read_documents(spark, root)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
