"""Licence scan: which documents hold the wording of a known licence, and where.

MinHash bands over overlapping windows of words find the templates that a window may
hold; exact containment of the template's shingles then decides. A window is as long as the template and
moves by a quarter of it, so one window always covers most of an occurrence: even of a notice that was edited up to the limit it shares at
least half of all shingles with the template, and is found by a band with a chance above 0.9999. Containment is measured with a step more at
both ends, which takes in the whole notice wherever it starts. Only windows with neighbouring shingles of some
template are hashed; the others can't hold one. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.sources.tables import read_table

#: Words in a shingle; short notices have few words, so pairs are used.
SHINGLE = 2
#: A window of likeness 0.51 shares no band with a chance of (1 - 0.51 ** 2) ** 36, about 1 in 50,000.
BANDS, ROWS = 36, 2
CONTAINED = 0.8

#: Short notices of common licences, as they stand in files and on pages.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
)


def _step(size: int) -> int:
    """Words between the starts of neighbouring windows of ``size`` words."""
    return max(1, size // 4)


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; full stops inside version numbers and hyphens stay."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.\-]+|\.(?!\p{N})", " ")), " +")


def _with_shingles(rows: DataFrame, text: str) -> DataFrame:
    """Adds words, and shingles: the hash of each pair of neighbouring words, in order.

    What a lambda reads again for each element has to be a column of its own, or it is computed each time.
    """
    worded = rows.withColumn("words", _words(F.coalesce(F.col(text).cast("string"), F.lit(""))))
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1), lambda a, b: F.xxhash64(a, b))
    return worded.withColumn("shingles", F.when(F.size("words") >= SHINGLE, pairs).otherwise(F.array().cast("array<bigint>")))


def _with_band_keys(rows: DataFrame, shingles: str) -> DataFrame:
    """A row for each band of the MinHash signature of a shingle set, with its hash as ``key``."""

    def least(seed: int) -> Column:
        return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(seed))))

    rows = rows.withColumns({f"least_{i}": least(i) for i in range(BANDS * ROWS)})
    keys = [F.xxhash64(F.lit(band), *(f"least_{band * ROWS + row}" for row in range(ROWS))) for band in range(BANDS)]
    return rows.withColumn("key", F.explode(F.array(*keys))).drop(*(f"least_{band}" for band in range(BANDS * ROWS)))


def templates_table(spark: SparkSession, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """template_id, license, its length in words and its shingle set. A template has two words at least."""
    rows = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template_id int, license string, template string").coalesce(1)
    return _with_shingles(rows, "template").select("template_id", "license", F.size("words").alias("template_words"), F.array_distinct("shingles").alias("template_shingles"))


def _families(known: list[Row]) -> dict[int, int]:
    """For each template_id the lowest one among the templates whose wording is so alike that one place may hold them all."""
    family = {row["template_id"]: row["template_id"] for row in known}
    for one in known:
        for other in known:
            shared = len(set(one["template_shingles"]) & set(other["template_shingles"]))
            if shared >= (2 * CONTAINED - 1) * min(len(one["template_shingles"]), len(other["template_shingles"])):
                low, high = sorted((family[one["template_id"]], family[other["template_id"]]))
                family = {i: low if of == high else of for i, of in family.items()}
    return family


def scan_licenses(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Finds the templates in whole documents.

    Returns a row for each document and template found in it: doc_id, license, template_id, first_word (of
    the best window, from 0), containment (share of the template's shingles in the window and a step around it) and windows (how
    many held it). Null or empty texts hold none. Where templates of like wording fit one place,
    only the one with the highest containment counts. ``templates`` (see ``templates_table``) is small: its lengths and shingles are collected.
    """
    known = templates.select("template_id", "template_words", "template_shingles").collect()
    if not known:
        return documents.limit(0).select("doc_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (("license", "string"), ("template_id", "int"), ("first_word", "int"), ("containment", "double"), ("windows", "long"))))
    vocabulary = sorted({shingle for row in known for shingle in row["template_shingles"]})
    sizes = sorted({row["template_words"] for row in known})

    hashed = _with_shingles(documents.select("doc_id", "text"), "text").select("doc_id", "shingles")
    # A window that holds most of a template has neighbouring shingles of templates; lone ones are common word pairs.
    beside = 1 if min(sizes) > 3 else 0
    known_here = hashed.withColumn("known", F.transform("shingles", lambda h: h.isin(vocabulary)))
    pairs = F.zip_with("known", F.slice("known", 1 + beside, F.greatest(F.size("known"), F.lit(1))), lambda a, b: a & F.coalesce(b, F.lit(False)))
    marked = known_here.withColumn("pairs", pairs).withColumn("hits", F.filter(F.transform("pairs", lambda hit, at: F.when(hit, at)), lambda at: at.isNotNull()))

    def starts(size: int) -> Column:
        """Window starts, every quarter window, of the windows with a hit."""
        step = _step(size)
        near = F.transform("hits", lambda at: F.transform(F.sequence(F.lit(0), F.lit((size - 2) // step)), lambda back: F.greatest(F.lit(0), (F.floor(at / step) - back).cast("int") * step)))
        return F.transform(F.array_distinct(F.flatten(near)), lambda at: F.struct(at.cast("int").alias("first_word"), F.lit(size).alias("size"), F.least(at, F.lit(step)).cast("int").alias("lead"), F.lit(step).alias("step")))

    # A filter before this point would be pushed down to the text and hash all of it again.
    windows = marked.select("doc_id", "shingles", F.explode_outer(F.concat(*(starts(size) for size in sizes))).alias("window")).where("window is not null")
    around = F.expr("slice(shingles, window.first_word - window.lead + 1, window.lead + window.size - 1 + window.step)")
    windows = windows.select("doc_id", "window.first_word", "window.size", "window.lead", around.alias("around")).withColumn("held", F.expr("array_distinct(slice(around, lead + 1, size - 1))"))
    keyed = _with_band_keys(windows, "held")
    by_key = F.broadcast(_with_band_keys(templates, "template_shingles"))  # BANDS rows a template, and all templates were collected above
    found = keyed.join(by_key, (keyed["key"] == by_key["key"]) & (keyed["size"] == by_key["template_words"]))

    def share(held: str) -> Column:
        return F.size(F.array_intersect("template_shingles", held)) / F.size("template_shingles")

    families, words = _families(known), {row["template_id"]: row["template_words"] for row in known}
    family = F.create_map(*(F.lit(i) for pair in families.items() for i in pair))[F.col("template_id")]
    family_words = F.create_map(*(F.lit(i) for template, of in families.items() for i in (template, words[of])))[F.col("template_id")]

    def best_near(*parts: str) -> Column:
        """The highest containment of windows that start up to half a window away."""
        return F.max("containment").over(Window.partitionBy("doc_id", *parts).orderBy("place").rangeBetween(-50, 50))

    return (
        found.withColumn("containment", share("around"))
        .where(F.col("containment") >= CONTAINED)
        .withColumn("inside", share("held"))
        .select("doc_id", "license", "template_id", "first_word", "containment", "inside", family.alias("family"), F.floor(100 * F.col("first_word") / family_words).alias("place"))
        .distinct()
        .withColumn("own_best", best_near("family", "template_id"))
        .withColumn("family_best", best_near("family"))
        .where("own_best >= family_best")
        .groupBy("doc_id", "license", "template_id")
        .agg(F.max(F.struct("containment", "inside", (-F.col("first_word")).alias("back"))).alias("best"), F.count_distinct("first_word").alias("windows"))
        .select("doc_id", "license", "template_id", (-F.col("best.back")).alias("first_word"), F.col("best.containment").alias("containment"), "windows")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"), templates_table(spark))
