"""Finding licence notices in text with a classifier trained on paragraphs.

The words and word pairs that notices in common use have go into a sparse
multinomial logistic regression over licence families and ordinary text.  It
learns from every paragraph of the corpus, and so does the probability from
which a paragraph is a notice.  A family is named only if the paragraph also shares
enough wording with one of its templates; else the notice is "unknown".
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm import rows

#: Notices that are in common use, by family.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is available under the terms of the Apache 2.0 license."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "Released under the BSD 3-Clause License."),
    "CC-BY": (
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL v3 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."),
}
FAMILIES = tuple(sorted(TEMPLATES))
ORDINARY = len(FAMILIES)  # class of text that is no notice

#: Variants made of each template; weight of all ordinary text, as a multiple of theirs.
VARIANTS, BACKGROUND = 40, 8
FEATURES = 1 << 14
#: Share of ordinary paragraphs that may pass for a notice, by calibration.
FALSE_ALARMS = 0.001
#: Share of a template's word pairs that a paragraph must have.
LEAST_WORDING = 0.6


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.concat_ws(" ", a, b))


def _every_term(text: Column) -> Column:
    return F.concat(_words(text), _pairs(_words(text)))


def _template_terms(spark: SparkSession) -> Column:
    """The words and word pairs of all templates, as a constant."""
    terms = F.array_distinct(F.flatten(F.array(*[_every_term(F.lit(t)) for f in FAMILIES for t in TEMPLATES[f]])))
    return F.lit(spark.range(1).select(terms).first()[0])


def _wording(terms: Column, family: Column) -> Column:
    """The largest share of a template's word pairs, over the templates of a family, that the terms have."""
    spark_words = lambda t: _pairs(_words(F.lit(t)))
    share = lambda t: F.size(F.array_intersect(spark_words(t), terms)) / F.size(F.array_distinct(spark_words(t)))
    return F.coalesce(*[F.when(family == i, F.array_max(F.array(*[share(t) for t in TEMPLATES[f]]))) for i, f in enumerate(FAMILIES)])


def _notices(spark: SparkSession) -> DataFrame:
    """(terms, label) of the templates, whole and with words missing."""
    notices = spark.createDataFrame([(t, i) for i, f in enumerate(FAMILIES) for t in TEMPLATES[f]], "text string, label int")
    copies = notices.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
    stays = lambda w, i: (F.col("copy") == 0) | (F.pmod(F.xxhash64(w, i, F.col("copy")), F.lit(10)) > 0)
    return copies.select(_every_term(F.array_join(F.filter(F.split("text", " "), stays), " ")).alias("terms"), "label")


def train(paragraphs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the probability of being a notice from which one is named.

    paragraphs has `terms`, `opening` (the terms of the first words) and
    `mentions`, whether the text speaks of licences; all others are ordinary text.
    """
    spark = paragraphs.sparkSession
    notices = _notices(spark).select(F.array_intersect("terms", _template_terms(spark)).alias("terms"), "label")
    # Notices are short, so each paragraph's first words are an example too: shortness alone must not tell.
    ordinary = paragraphs.where(~F.col("mentions")).select(F.explode(F.array("terms", "opening")).alias("terms"), F.lit(ORDINARY).alias("label"))
    # A table may hold nothing but notices; the empty text keeps the class of ordinary text in the model.
    ordinary = ordinary.union(spark.range(1).select(F.array().cast("array<string>"), F.lit(ORDINARY)))
    # However large the corpus, ordinary text must not outweigh the notices.
    weight = min(1.0, BACKGROUND * notices.count() / ordinary.count())
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(family="multinomial", maxIter=40, regParam=0.001, featuresCol="features", labelCol="label", weightCol="weight",
                                    probabilityCol="probability", predictionCol="prediction", rawPredictionCol="raw")
    examples = notices.withColumn("weight", F.lit(1.0)).union(ordinary.withColumn("weight", F.lit(weight)))
    model = PipelineModel([hashing, regression.fit(hashing.transform(examples))])
    alarm = model.transform(ordinary).groupBy(F.round(1 - F.get(vector_to_array("probability"), F.lit(ORDINARY)), 4).alias("p")).count()
    threshold = alarm.agg(F.percentile("p", F.lit(1 - FALSE_ALARMS), F.col("count"))).first()[0]
    return model, max(threshold, 0.5)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each licence notice: the document's id, paragraph (line number), family, probability, wording.

    family is "unknown" for a notice whose wording fits no template of the
    likeliest family.  A paragraph is one line, so a notice broken over several
    lines is mostly unknown.  Null and empty texts, and empty tables, have no
    paragraphs; repeated rows are reported each.
    """
    lines = (docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("paragraph", "text"))
             .where("trim(text) != ''"))
    # Words that no template has can't speak for a notice.  What is left is small, and stored, as fitting reads it several times.
    known = _template_terms(docs.sparkSession)
    terms = lambda text: F.array_intersect(_every_term(text), known).alias("terms")
    paragraphs = rows.stored(lines.select("id", "paragraph", terms(F.col("text")), terms(F.substring_index("text", " ", 5)).alias("opening"),
                                          F.lower("text").rlike("licen[cs]|redistribut|copyright|permission").alias("mentions")), "licence-terms")
    model, threshold = train(paragraphs)
    scored = model.transform(paragraphs).withColumn("p", vector_to_array("probability"))
    notices = scored.where((1 - F.get("p", F.lit(ORDINARY))) >= threshold).select(
        "id", "paragraph", "terms", F.slice("p", 1, len(FAMILIES)).alias("p"))
    likely = notices.withColumn("family", F.array_position("p", F.array_max("p")).cast("int") - 1).withColumn("wording", _wording(F.col("terms"), F.col("family")))
    name = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("family") + 1)
    return likely.select(F.col("id").alias(id_column), "paragraph", F.when(F.col("wording") >= LEAST_WORDING, name).otherwise("unknown").alias("family"),
                         F.array_max("p").alias("probability"), "wording")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan(rows.read_table(spark, folder, "documents"))
