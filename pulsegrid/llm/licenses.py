"""Find licence notices in documents, paragraph by paragraph.

A logistic regression over words and word pairs names the licence family of
each paragraph. It learns from notices written by rule for every family, and from
all ordinary paragraphs of the corpus itself. It looks at the words and pairs that notices
have, so that ordinary paragraphs which share the same ones count as one row. A notice may be wrapped over several lines,
so neighbouring short lines are also read together. A paragraph counts as a licence only
above a probability that ordinary paragraphs hardly ever reach. A comparison with
the family's own wording then confirms the family; licence-like paragraphs that
it does not confirm are reported as ``unknown``.

Everything runs as DataFrame and ML-library operations inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.common import read_documents
from pulsegrid.session import materialize

# What notices call each family, and the opening words of its text.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache-2.0 license"],
    "bsd": ["BSD 3-Clause License", "New BSD license", "BSD 2-Clause License"],
    "cc-by": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "cc0": ["Creative Commons Zero v1.0 Universal public domain dedication", "CC0 1.0"],
    "gpl": ["GNU General Public License, version 3", "GPL-3.0 license", "GNU GPL v2 or later"],
    "lgpl": ["GNU Lesser General Public License, version 2.1", "LGPL-3.0 license"],
    "mit": ["MIT License", "MIT licence (Expat)"],
    "mpl": ["Mozilla Public License, version 2.0", "MPL-2.0 license"],
    "reserved": ["All rights reserved"],
}
# Rarer families share one class; their names tell them apart.
RARE_NAMES = {
    "afl": ["Academic Free License, version 3.0", "AFL-3.0 license"],
    "agpl": ["GNU Affero General Public License, version 3", "AGPL-3.0 license"],
    "cc-by-nc-sa": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"],
    "epl": ["Eclipse Public License, version 2.0", "EPL-2.0 license"],
}
OPENINGS = {
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "reserved": "No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher",
}
# Words that turn the opening of one family's text into that of another.
CHANGED_BY = {"gpl": ["affero", "lesser"]}
NOTICES = [
    "{}", "{}.", "Released under the {}.", "Licensed under the {}.", "Licensed under {}.", "This work is licensed under the {}.",
    "This work is licensed under a {}.", "This software is distributed under the {}.", "Available under the terms of the {}.",
    "This file is part of a project covered by the {}, see LICENSE for details.", "Copyright 2024 the authors. {}.", "SPDX-License-Identifier: {}",
]
NONE = "none"
RARE = "rare"
FAMILIES = [NONE, *NAMES, RARE]

# Notices are few, so each weighs as much as this share of all ordinary paragraphs.
NOTICE_SHARE = 0.02

# Ordinary paragraphs that may pass as licences, and the share of a text's opening
# words that a paragraph needs for confirmation.
FALSE_ALARMS = 0.0005
CONFIRMED = 0.75

# Least probability that a paragraph needs, however rarely ordinary ones come near it.
LEAST_PROBABILITY = 0.25

# A wrapped notice is looked for in up to this many lines with this many characters
# together. Every wording has a word with one of these signs.
WRAPPED_LINES = 6
WRAPPED_CHARS = 500
SIGNS = r"(?i)licen[cs]e|redistribut|permission|permitted|reserved|public|creative|\bcc"


class Model(NamedTuple):
    terms: CountVectorizerModel
    classifier: LogisticRegressionModel
    threshold: float


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _terms(paragraphs: DataFrame) -> DataFrame:
    """Add ``terms``, the words and word pairs of the column ``words``."""
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return paragraphs.withColumn("terms", F.concat("words", F.filter(pairs, lambda p: p.isNotNull())))


def notices(spark: SparkSession) -> DataFrame:
    """``(family, text)``: every notice of every name, and the opening words."""
    rows = [(family, pattern.format(name)) for family, names in NAMES.items() for name in names for pattern in NOTICES]
    rows += [(RARE, pattern.format(name)) for names in RARE_NAMES.values() for name in names for pattern in NOTICES]
    return spark.createDataFrame([*rows, *OPENINGS.items()], "family string, text string")


def _probabilities(features: DataFrame, classifier: LogisticRegressionModel) -> DataFrame:
    """Add ``family``, the likeliest one, and ``licensed``, the probability of any family."""
    out = classifier.transform(features).withColumn("p", vector_to_array("probability"))
    best = F.array_position(F.slice("p", 2, len(FAMILIES) - 1), F.array_max(F.slice("p", 2, len(FAMILIES) - 1))).cast("int")
    family = F.get(F.array(*map(F.lit, FAMILIES)), best)
    return out.withColumn("family", family).withColumn("licensed", 1 - F.get("p", F.lit(0))).drop("p", "features", "probability", "rawPrediction", "prediction")


def fit(paragraphs: DataFrame) -> Model:
    """Train on the notices and on all paragraphs ``text`` that don't speak of licences or rights.

    A quarter of the ordinary paragraphs stays out of training and sets the threshold.
    """
    known = _terms(notices(paragraphs.sparkSession).withColumn("words", words(F.col("text"))))
    # There are a few hundred notices, whatever the corpus.
    vocabulary = sorted(row.term for row in known.select(F.explode("terms").alias("term")).distinct().collect())
    terms = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True)
    plain = paragraphs.where(~F.col("text").rlike(r"(?i)licen[cs]e|copyright|rights reserved|permission") & F.col("text").rlike(r"[\p{L}\p{N}]"))
    plain = terms.transform(_terms(plain.select(words(F.col("text")).alias("words")))).groupBy("features").agg(F.count("*").cast("double").alias("weight"))
    plain = materialize(plain.withColumn("held_out", F.pmod(F.xxhash64("features"), F.lit(4)) == 0), "ordinary-paragraphs")

    training = plain.where("not held_out").select(F.lit(0.0).alias("label"), "features", "weight")
    ordinary = training.agg(F.sum("weight")).first()[0] or 0.0
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    named = terms.transform(known).select(label.cast("double").alias("label"), "features", F.lit(max(1.0, NOTICE_SHARE * ordinary)).alias("weight"))
    trainer = LogisticRegression(family="multinomial", regParam=0.002, maxIter=30, weightCol="weight")
    classifier = trainer.fit(training.unionByName(named))
    # Rounded, so that there are few different values to sort.
    reached = _probabilities(plain.where("held_out"), classifier).groupBy(F.round("licensed", 4).alias("licensed")).agg(F.sum("weight").cast("long").alias("n"))
    reached = reached.agg(F.percentile("licensed", 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    return Model(terms, classifier, max(LEAST_PROBABILITY, reached or 0.0))


def classify(paragraphs: DataFrame, model: Model) -> DataFrame:
    """The licence-like rows of ``paragraphs``, with ``license`` and its ``probability``.

    ``license`` is ``unknown`` unless the words of one of the family's names stand there
    in a row, up to a comma before the version, or most of its opening words do and none
    that makes them another family's.
    """
    found = _probabilities(model.terms.transform(_terms(paragraphs.withColumn("words", words(F.col("text"))))).drop("terms"), model.classifier)
    line = lambda text: F.concat(F.lit(" "), F.array_join(text, " "), F.lit(" "))

    def named(names: list[str]) -> Column:
        return reduce(Column.__or__, (line(F.col("words")).contains(line(words(F.lit(name.split(",")[0])))) for name in names))

    confirmed = F.lit(False)
    for family, names in NAMES.items():
        fits = named(names)
        if family in OPENINGS:
            own = words(F.lit(OPENINGS[family]))
            share = F.size(F.array_intersect("words", own)) / F.size(F.array_distinct(own))
            changed = F.arrays_overlap("words", F.array(*map(F.lit, CHANGED_BY.get(family, [""]))))
            fits = fits | ((share >= CONFIRMED) & ~changed)
        confirmed = confirmed | ((F.col("family") == family) & fits)
    rare = F.coalesce(*(F.when((F.col("family") == RARE) & named(names), F.lit(family)) for family, names in RARE_NAMES.items()))
    found = found.where(F.col("licensed") > model.threshold)
    return found.withColumn("license", F.coalesce(F.when(confirmed, F.col("family")), rare, F.lit("unknown"))).withColumnRenamed("licensed", "probability").drop("family", "words")


def wrapped(blocks: DataFrame) -> DataFrame:
    """``(same, block, line, n, text)``: runs of ``n`` neighbouring short lines that may hold a notice, joined."""
    lines = blocks.where(F.col("text").rlike(SIGNS)).select("same", "block", F.split("text", "\n").alias("lines"))
    starts = lines.select("*", F.posexplode("lines").alias("line", "first")).where(F.length("first") < WRAPPED_CHARS)
    runs = starts.select("*", F.explode(F.sequence(F.lit(2), F.lit(WRAPPED_LINES))).alias("n")).where(F.col("line") + F.col("n") <= F.size("lines"))
    joined = runs.select("same", "block", "line", "n", F.array_join(F.slice("lines", F.col("line") + 1, F.col("n")), " ").alias("text"))
    return joined.where((F.length("text") <= WRAPPED_CHARS) & F.col("text").rlike(SIGNS))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, licenses, n_paragraphs, probability)`` for each row of ``docs``.

    Paragraphs are lines, or blocks between blank lines where a notice is wrapped.
    ``licenses`` lists the families found, sorted, and ``n_paragraphs`` counts the
    paragraphs with one. Null and empty texts have none; repeated rows come back
    repeated. An empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    blocks = docs.select(F.xxhash64(body).alias("same"), F.posexplode(F.split(body, r"\n\s*\n")).alias("block", "text"))
    lines = blocks.select("same", "block", F.posexplode(F.split("text", "\n")).alias("line", "text")).where("text <> ''")
    found = classify(lines.withColumn("n", F.lit(1)).select("same", "block", "line", "n", "text").unionByName(wrapped(blocks)), fit(lines.select("text")))
    ended = F.col("text").rlike(r"[.!?]\s*$")
    found = found.groupBy("same", "block").agg(F.collect_set(F.struct("line", "n", "license", "probability", ended.alias("ended"))).alias("all"))
    # A line that names a family speaks for itself; joined lines count where none of theirs does.
    named = F.filter("all", lambda x: (x.n == 1) & (x.license != "unknown"))
    joined = F.filter("all", lambda x: (x.n > 1) & (x.license != "unknown") & ~F.exists(named, lambda y: (y.line >= x.line) & (y.line < x.line + x.n)))
    unknown = F.filter("all", lambda x: (x.n == 1) & (x.license == "unknown") & ~F.exists(joined, lambda y: (x.line >= y.line) & (x.line < y.line + y.n)))
    # A sentence that goes on after the line with the name says nothing new.
    unknown = F.filter(unknown, lambda x: ~F.exists(named, lambda y: (y.line + 1 == x.line) & ~y.ended))
    alone = F.concat(named, unknown)
    found = found.select("same", F.concat(alone, joined).alias("kept"), (F.size(F.array_distinct(F.transform(alone, lambda x: x.line))) + F.least(F.size(joined), F.lit(1))).alias("n"))
    found = found.groupBy("same").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col("kept.license"))))).alias("licenses"),
        F.sum("n").alias("n_paragraphs"),
        F.max(F.array_max("kept.probability")).alias("probability"),
    )
    return docs.select(F.col(key), F.xxhash64(body).alias("same")).join(found, "same", "left").select(
        key, F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), F.coalesce("n_paragraphs", F.lit(0)).alias("n_paragraphs"), "probability"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that each document names."""
    return scan(read_documents(spark, root))
