"""Licence notices in documents.

A logistic regression over hashed word n-grams, trained on common notices and
on ordinary paragraphs, names the licence family of each paragraph. A text
that merely resembles a notice is unknown: either its score is below a bound
calibrated on ordinary paragraphs left out of training, or no notice of the
predicted family shares enough words with it.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import read_table
from tillroll.llm.samples import labelled_sample
from tillroll.sources.workspace import materialize

NONE, UNKNOWN = "none", "unknown"
#: Documents whose paragraphs are the model's ordinary ones, and the most paragraphs.
SAMPLE_DOCS, SAMPLE = 500, 5000
BUCKETS = 1 << 14
#: The blank before a sentence. A colon ends one only after three words, for it
#: may also follow a label, as in "License: MIT".
SENTENCE = (
    r" (?=[^\p{L}\p{N} ]?\p{Lu})(?<=[.!?;:][\"')\u00bb\u201d]? )"
    r"(?:(?<!: )|(?<=[^ ]{1,40} [^ ]{1,40} [^ ]{1,40}: )(?<!License-Identifier: ))"
)
#: Share of a paragraph's words that a notice of the family must have to
#: confirm it, and any notice to make it a licence text of an unknown family.
CONFIRMED, SIMILAR = 0.6, 0.4
#: Usual notices have one of these, in lower case.
TERMS = ("licens", "licenc", "copyright", "rights", "permission", "permitted", "public domain")
#: Without a term, so many of a paragraph's pairs of neighbouring words must be in
#: a notice too. A single word, as the German "mit", then never is one.
PHRASED = 0.5
#: ASCII characters that end a word, and a pattern of all others that do. Hyphens
#: are part of a word only inside it.
MARKS = string.punctuation.replace("-", "") + "".join(map(chr, [*range(1, 32), 127]))
OTHER_MARKS = r"[^\p{ASCII}\p{L}\p{M}\p{N}]+|-(?![\p{L}\p{N}])|(?<![\p{L}\p{M}\p{N}])-"
#: Usual notices and the opening sentences of licence texts, by family.
NOTICES: dict[str, tuple[str, ...]] = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is licensed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.',
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the 3-Clause BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This article is distributed under the CC BY-NC-SA 4.0 license.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the CC BY-SA 4.0 license.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Dedicated to the public domain under CC0 1.0.",
    ),
    "all-rights-reserved": (
        "All rights reserved.",
        "Copyright 2020 Example Ltd. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}


def words_of(text: Column) -> Column:
    """Lower-case words without punctuation; a hyphen inside one stays."""
    # Most texts have ASCII marks only, which need no pattern.
    others = (F.length(text) < F.octet_length(text)) | F.contains(text, F.lit("-"))
    plain = F.when(others, F.regexp_replace(text, OTHER_MARKS, " ")).otherwise(text)
    return F.array_remove(F.split(F.translate(F.lower(plain), MARKS, " " * len(MARKS)), " "), "")


def _pairs(words: Column) -> Column:
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.size(following)), following, lambda a, b: F.concat(a, F.lit(" "), b))


def word_grams(words: Column) -> Column:
    """All words and pairs of neighbours."""
    # The words are computed once, however often they occur here.
    return F.transform(F.array(words), lambda own: F.concat(own, _pairs(own)))[0]


def has_term(text: str) -> Column:
    """Whether a text speaks of a licence or of rights."""
    return reduce(or_, (F.contains(F.lower(text), F.lit(term)) for term in TERMS))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``paragraph`` for every sentence of every line."""
    lines = docs.select("doc_id", F.explode(F.split("text", "\n+")).alias("line"))
    return lines.select("doc_id", F.explode(F.split("line", SENTENCE)).alias("paragraph")).where(F.trim("paragraph") != "")


def _notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f, t) for f, texts in NOTICES.items() for t in texts], "family string, paragraph string")


def _shared(found: Column, family: Column | None, parts: Callable[[Column], Column]) -> Column:
    """The largest share of ``found`` that is among the ``parts`` of a notice's words."""
    notices = F.array(*(F.struct(F.lit(f).alias("family"), parts(words_of(F.lit(t))).alias("parts")) for f, texts in NOTICES.items() for t in texts))
    own = notices if family is None else F.filter(notices, lambda n: n["family"] == family)
    distinct = F.array_distinct(found)
    shares = F.transform(own, lambda n: F.size(F.array_intersect(distinct, n["parts"])) / F.greatest(F.size(distinct), F.lit(1)))
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def shared_words(words: Column, family: Column | None = None) -> Column:
    """The largest share of ``words`` that a notice has, of one family or of all."""
    return _shared(words, family, lambda own: own)


def shared_pairs(words: Column, family: Column) -> Column:
    """The largest share of neighbours in ``words`` that are neighbours in a notice of the family."""
    return _shared(_pairs(words), family, _pairs)


def resembles_notice(words: Column) -> Column:
    """Shares many words with a notice, and speaks of a licence or of rights."""
    return F.exists(words, lambda w: w.rlike("^(licen[cs]|copyright|rights$)")) & (shared_words(words) >= SIMILAR)


@dataclass
class LicenceModel:
    """A fitted classifier, its classes in label order and the least score to trust."""

    stages: PipelineModel
    classes: list[str]
    least_score: float = 0.5

    def scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a ``paragraph``, the predicted class and its ``score``."""
        out = self.stages.transform(_featured(rows))
        label = F.array(*map(F.lit, self.classes))[F.col("prediction").cast("int")]
        score = F.array_max(vector_to_array("probability"))
        return out.select(*rows.columns, "words", label.alias("predicted"), score.alias("score"))


def _featured(rows: DataFrame) -> DataFrame:
    words = rows.withColumn("words", words_of(F.col("paragraph")))
    return words.withColumn("grams", word_grams(F.col("words")))


def train(docs: DataFrame) -> LicenceModel:
    """Fit the classifier on the notices and on paragraphs of a few ``docs``.

    Paragraphs that resemble a notice are left out, since they may be one. The
    least score is the best that a family reaches on a fifth of the ordinary
    paragraphs, which the model doesn't learn from.
    """
    spark = docs.sparkSession
    ids = labelled_sample(docs.select("doc_id", F.lit(NONE).alias("family")), "doc_id", "family", SAMPLE_DOCS)
    few = docs.join(ids, "doc_id")
    ordinary = _featured(paragraphs(few)).where(~resembles_notice(F.col("words"))).select("paragraph")
    # Chosen by hash, so that every run fits the same model.
    ordinary = materialize(ordinary.distinct().orderBy(F.xxhash64("paragraph"), "paragraph").limit(SAMPLE))
    learned = F.pmod(F.xxhash64("paragraph"), F.lit(5)) > 0
    classes = [NONE, *NOTICES]
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    # Each notice weighs as much as a few hundred paragraphs, for there are few.
    rows = _notices(spark).withColumn("weight", F.lit(100.0)).unionByName(ordinary.where(learned).select(F.lit(NONE).alias("family"), "paragraph", F.lit(1.0).alias("weight")))
    hashing = HashingTF(inputCol="grams", outputCol="counts", numFeatures=BUCKETS, binary=True)
    scaling = Normalizer(inputCol="counts", outputCol="features")
    features = scaling.transform(hashing.transform(_featured(rows.withColumn("label", label))))
    regression = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, weightCol="weight")
    model = LicenceModel(PipelineModel([hashing, scaling, regression.fit(features)]), classes)
    wrong = model.scored(ordinary.where(~learned)).where(F.col("predicted") != NONE).agg(F.max("score")).first()[0]
    model.least_score = max(model.least_score, wrong or 0.0)
    return model


def find_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id``, ``paragraph`` and ``family`` of every licence notice."""
    likely = model.scored(paragraphs(docs)).where(F.col("predicted") != NONE)
    words, family = F.col("words"), F.col("predicted")
    phrased = has_term("paragraph") | (shared_pairs(words, family) >= PHRASED)
    sure = (F.col("score") >= model.least_score) & (shared_words(words, family) >= CONFIRMED) & phrased
    family = F.when(sure, F.col("predicted")).when(resembles_notice(F.col("words")), UNKNOWN)
    return likely.select("doc_id", "paragraph", family.alias("family")).where("family IS NOT NULL")


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, sorted ``licences`` and ``n_notices`` for every row of ``docs``.

    A document without a notice, and a null or empty text, has an empty list.
    Rows that share a doc_id share their notices; one without a doc_id gets
    those of all such rows.
    """
    texts = docs.select("doc_id", "text")
    found = find_notices(texts, train(texts)).groupBy("doc_id").agg(F.array_sort(F.collect_set("family")).alias("licences"), F.count("*").alias("n_notices"))
    ids, found = texts.select("doc_id"), found.withColumnRenamed("doc_id", "found_id")
    joined = ids.join(found, ids["doc_id"].eqNullSafe(found["found_id"]), "left")
    return joined.select("doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), F.coalesce("n_notices", F.lit(0)).alias("n_notices"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licences(read_table(spark, root, "documents"))
