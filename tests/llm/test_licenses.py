import os
import textwrap

from pyspark.sql import functions as F

from pulsegrid.llm import licenses


def test_finds_the_notices_in_documents(spark, sf001):
    notices = {
        "GNU General Public License": "gpl", "All rights reserved.": "reserved", "CC BY-NC 4.0": "cc-by-nc", "MIT License": "mit", "Apache License": "apache",
    }
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    extra = [
        (-1, None), (-2, ""), (-3, "\n\n"), (-4, "word " * 20000), (-5, "Some text.\nDistributed under the Mozilla Public License, version 2.0\nmore"),
        (-6, "This work is licensed under the Frobnicator License, see LICENSE for details."),
    ]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    found = {r.doc_id: r for r in licenses.scan(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    expected = {k: sorted({f for n, f in notices.items() if n in t}) for k, t in texts.items() if k >= 0}
    wrong = {k: (e, found[k].licenses) for k, e in expected.items() if e != found[k].licenses}
    assert sum(map(bool, expected.values())) > 10
    assert len(wrong) <= 0.005 * len(expected), wrong
    assert [found[-i].licenses for i in range(1, 6)] == [[], [], [], [], ["mpl"]]
    assert found[-6].licenses == ["unknown"]


def test_finds_wrapped_notices(spark, sf001):
    headers = {
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish',
    }
    rows = [(-i, "Some words first.\n\n" + "\n".join(textwrap.wrap(t, width)) + "\n\nMore.") for i, (t, width) in enumerate(((t, w) for t in headers.values() for w in (70, 80)), 1)]
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    found = {r.doc_id: r for r in licenses.scan(docs.unionByName(spark.createDataFrame(rows * 2, docs.schema))).where("doc_id < 0").collect()}
    assert [(found[-i].licenses, found[-i].n_paragraphs) for i in range(1, 7)] == [([f], 1) for f in headers for _ in range(2)]


def test_near_names_are_not_confused(spark, sf001):
    notices = {
        "Licensed under the GNU Affero General Public License, version 3.": "agpl", "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd", "Released under the Eclipse Public License 2.0.": "epl",
        "Released under the Academic Free License 3.0.": "afl", "Licensed under the Frobnicator Public License, version 2.0.": "unknown",
        "Licensed under the GNU General Public License, version 3.": "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by": "agpl",
    }
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    extra = spark.createDataFrame([(-i, t) for i, t in enumerate(notices, 1)], docs.schema)
    found = {r.doc_id: r.licenses for r in licenses.scan(docs.unionByName(extra)).where("doc_id < 0").collect()}
    assert {t: found[-i] for i, t in enumerate(notices, 1)} == {t: [f] for t, f in notices.items()}


def test_empty_and_unusual_tables(spark):
    docs = spark.createDataFrame([(1, "MIT License")], "doc_id long, text string")
    assert licenses.scan(docs.where("false")).collect() == []
    assert [r.licenses for r in licenses.scan(docs).collect()] == [["mit"]]  # no ordinary paragraph to learn from


def test_learns_from_every_ordinary_paragraph(spark):
    plain = spark.range(20000).select(F.concat(F.lit("see the work under number "), "id").alias("text"))
    rare = spark.range(80).select(F.concat_ws(" ", F.lit("this file is public"), F.when(F.col("id") % 2 == 0, "for any use"), "id").alias("text"))
    alone, both = licenses.fit(plain), licenses.fit(plain.unionByName(rare))
    # Even a few among very many paragraphs change what is learnt.
    assert abs(alone.classifier.coefficientMatrix.toArray() - both.classifier.coefficientMatrix.toArray()).max() > 1e-4
    assert licenses.classify(rare, both).count() == 0
