"""Licence notices in texts, found by a trained paragraph classifier and confirmed against templates."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_documents

# Notices as projects state them, by licence family.
TEMPLATES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
        "by the Free Software Foundation.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
        "This project is available under the Apache License 2.0.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met.",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
}
FAMILIES = sorted(TEMPLATES)
_OTHER = len(FAMILIES)
_HASHED = 1 << 13
_STRETCH = 350  # characters; twice the longest template
_EVERYDAY = {"a", "and", "any", "as", "by", "for", "in", "is", "it", "of", "or", "that", "the", "this", "to", "under", "use", "with", "you"}


def _grams(paragraph: Column) -> Column:
    """Distinct lower-case words and word pairs."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), 0)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def _template_grams(spark: SparkSession) -> list[tuple[int, list[str]]]:
    rows = [(i, text) for i, family in enumerate(FAMILIES) for text in TEMPLATES[family]]
    grams = spark.createDataFrame(rows, "family int, text string").select("family", _grams(F.col("text")).alias("grams"))
    return [(r["family"], r["grams"]) for r in grams.collect()]


def _coverage(grams: Column, templates: list[tuple[int, list[str]]], family: int) -> Column:
    """The largest share of a template of ``family`` that the paragraph repeats."""
    shares = [F.size(F.array_intersect(grams, F.lit(own))) / len(own) for of, own in templates if of == family]
    return F.greatest(*shares) if len(shares) > 1 else shares[0]


def paragraphs(documents: DataFrame) -> DataFrame:
    """(doc_id, paragraph) for every line; a null text has one null line, so each document stays."""
    return documents.select("doc_id", F.explode_outer(F.split("text", "\n", -1)).alias("paragraph"))


def _telling_words(templates: list[tuple[int, list[str]]], confirmed: float) -> str:
    """A pattern of words of which a text has at least one if it repeats ``confirmed`` of a template."""
    telling = set()
    for _, grams in templates:
        left = grams
        for word in sorted((g for g in grams if " " not in g), key=lambda w: (w in _EVERYDAY, -len(w), w)):
            if len(left) < confirmed * len(grams):
                break
            left = [g for g in left if word not in g.split(" ")]
            telling.add(word)
    return rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(telling))})(?![\p{{L}}\p{{N}}])"


def stretches(documents: DataFrame, telling: str) -> DataFrame:
    """(doc_id, row, first, last, paragraph) for every line, and for neighbouring lines that may be one wrapped notice.

    Neighbouring lines are joined from each line on, by two, three and more, up to a
    line without letters or digits or until they are longer than a notice.  Joined
    lines without a word of the pattern ``telling`` are left out.
    """
    lines = F.split("text", "\n", -1)
    joined = F.transform(  # a line with more than a notice counts by its end when it comes first, by its start when last
        "_lines", lambda line, i: F.aggregate(
            F.slice("_lines", i + 2, _STRETCH // 2),
            F.struct(F.expr("array()").cast("array<string>").alias("texts"), F.substring(line, -_STRETCH, _STRETCH).alias("text"),
                     F.rlike(line, F.lit(r"[\p{L}\p{N}]")).alias("open")),
            lambda seen, more: F.when(
                seen["open"] & (F.length(seen["text"]) < _STRETCH) & F.rlike(more, F.lit(r"[\p{L}\p{N}]")),
                F.struct(
                    F.array_append(seen["texts"], F.concat_ws(" ", seen["text"], F.substring(more, 1, _STRETCH))).alias("texts"),
                    F.concat_ws(" ", seen["text"], F.substring(more, 1, _STRETCH)).alias("text"), F.lit(True).alias("open"),
                ),
            ).otherwise(F.struct(seen["texts"].alias("texts"), seen["text"].alias("text"), F.lit(False).alias("open"))),
            lambda seen: F.filter(
                F.transform(seen["texts"], lambda text, k: F.struct(i.alias("first"), (i + k + 1).alias("last"), text.alias("paragraph"))),
                lambda s: F.rlike(s["paragraph"], F.lit(telling)),
            ),
        ),
    )
    single = F.transform("_lines", lambda line, i: F.struct(i.alias("first"), i.alias("last"), line.alias("paragraph")))
    return (
        documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), lines.alias("_lines"))
        .withColumn("_parts", F.when(F.rlike("text", F.lit(telling)), F.concat(single, F.flatten(joined))).otherwise(single))
        .select("doc_id", "row", F.explode_outer("_parts").alias("_part")).select("doc_id", "row", "_part.*")
    )


class LicenseClassifier:
    """Logistic regression over hashed words and word pairs, with a calibrated chance that a notice is of the
    family it names."""

    def __init__(self, model: LogisticRegressionModel, slope: float, offset: float, templates: list[tuple[int, list[str]]]):
        self.model, self.slope, self.offset, self.templates = model, slope, offset, templates

    def scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with grams) plus family (its number; the last for no licence) and confidence."""
        found = self.model.transform(HashingTF(numFeatures=_HASHED, inputCol="grams", outputCol="features").transform(rows))
        chances = vector_to_array("probability")
        best = F.array_max(F.slice(chances, 1, _OTHER))
        logit = F.log((best + 1e-9) / (1 - best + 1e-9))
        return found.withColumn("family", F.array_position(chances, best).cast("int") - 1).withColumn(
            "confidence", 1 / (1 + F.exp(-(self.slope * logit + self.offset)))
        ).drop("features", "rawPrediction", "probability", "prediction")


def train_classifier(documents: DataFrame, sample: int = 20_000) -> LicenseClassifier:
    """Train on the notice templates and on ``sample`` paragraphs of the corpus at most.

    The sampled paragraphs are chosen by hash.  They stand for text without a
    licence, unless they repeat half of a template.  Each template also appears
    shortened and run together with sampled text, as notices do in pages.  A
    quarter of the rows is held out to calibrate the confidence.
    """
    spark = documents.sparkSession
    templates = _template_grams(spark)
    drawn = (
        paragraphs(documents.select("doc_id", "text")).where(F.length("paragraph") > 0)
        .orderBy(F.xxhash64("paragraph", "doc_id")).limit(sample).select("paragraph")
    )
    grams = _grams(F.col("paragraph"))
    most = F.greatest(*(_coverage(F.col("grams"), templates, family) for family in range(_OTHER)))
    plain = drawn.withColumn("grams", grams).where(most < 0.5).select("paragraph", F.lit(_OTHER).alias("label")).cache()

    notices = []
    fillers = [r["paragraph"][:200] for r in plain.limit(40).collect()] or [""]
    for label, family in enumerate(FAMILIES):
        for text in TEMPLATES[family]:
            words = text.split()
            notices += [(text, label), (" ".join(words[: max(5, len(words) * 3 // 4)]), label)]
            notices += [(f"{filler} {text}" if i % 2 else f"{text} {filler}", label) for i, filler in enumerate(fillers)]
    rows = plain.unionByName(spark.createDataFrame(notices, "paragraph string, label int")).withColumn("grams", grams)
    rows = rows.withColumn("held", F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0).withColumn("label", F.col("label").cast("double"))
    hashed = HashingTF(numFeatures=_HASHED, inputCol="grams", outputCol="features").transform(rows.where("not held"))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60).fit(hashed)

    raw = LicenseClassifier(model, 1.0, 0.0, templates)
    held = raw.scored(rows.where("held")).select(
        F.array(F.log(F.col("confidence") / (1 - F.col("confidence")))).alias("x"), (F.col("family") == F.col("label")).cast("double").alias("y")
    )
    curve = LogisticRegression(featuresCol="x", labelCol="y", regParam=1e-2).fit(held.withColumn("x", array_to_vector("x")))
    plain.unpersist()
    return LicenseClassifier(model, float(curve.coefficients[0]), float(curve.intercept), templates)


def find_licenses(documents: DataFrame, classifier: LicenseClassifier, confident: float = 0.5, confirmed: float = 0.6) -> DataFrame:
    """One row for each document with the licence families that it states, on one line or wrapped over several.

    A line, or a stretch of neighbouring lines, is a notice when the classifier is
    ``confident`` and the text repeats ``confirmed`` of one of the family's
    templates.  Of notices that share a line, the one that repeats most of its
    template counts, and of equal ones the shortest.  A line of which the classifier is
    confident but that is in no notice counts in ``n_unknown``.  A null or empty text
    has no notice; rows that share a doc_id count as one document.
    """
    parts = stretches(documents, _telling_words(classifier.templates, confirmed))
    found = classifier.scored(parts.withColumn("grams", F.coalesce(_grams(F.col("paragraph")), F.array().cast("array<string>"))))
    coverage = F.lit(0.0)
    for family in range(_OTHER):
        coverage = F.when(F.col("family") == family, _coverage(F.col("grams"), classifier.templates, family)).otherwise(coverage)
    notice = F.col("confidence") >= confident
    place = [F.col("row"), F.col("first"), F.col("last")]
    ranked = F.struct((-F.col("coverage")).alias("rank"), (F.col("last") - F.col("first")).alias("more"), *place, "family", "confidence")

    def apart(chosen: Column, part: Column) -> Column:
        return ~F.exists(chosen, lambda c: (c["row"] == part["row"]) & (c["first"] <= part["last"]) & (part["first"] <= c["last"]))

    return (
        found.withColumn("coverage", F.when(notice, coverage))
        .withColumn("known", notice & (F.col("coverage") >= confirmed))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("known"), ranked))).alias("known"),
            F.collect_list(F.when(notice & ~F.col("known") & (F.col("first") == F.col("last")), F.struct(*place))).alias("unknown"),
        )
        .withColumn("notices", F.aggregate(
            "known", F.slice("known", 1, 0), lambda chosen, part: F.when(apart(chosen, part), F.array_append(chosen, part)).otherwise(chosen)
        ))
        .select(
            "doc_id",
            F.filter(F.lit(FAMILIES), lambda name, i: F.exists("notices", lambda n: n["family"] == i)).alias("licenses"),
            F.size("notices").cast("long").alias("n_notices"),
            F.size(F.filter("unknown", lambda part: apart(F.col("notices"), part))).cast("long").alias("n_unknown"),
            F.array_max(F.transform("notices", lambda n: n["confidence"])).alias("confidence"),
        )
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families stated in every document."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    return find_licenses(documents, train_classifier(documents))
