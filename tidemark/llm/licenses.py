"""Finding licence notices in documents, paragraph by paragraph.

A multinomial logistic regression over word pairs tells the families of licences from each
other and from ordinary text. It is trained on fragments of the notices below and on ordinary
paragraphs of the corpus, and reads every paragraph. One that reads like a licence is given a
family only if the model is as sure as it was of held-out fragments, and if the paragraph shares
enough word pairs with one of the family's notices. If it shares some with any notice, its family
is "unknown"; if it shares none, it is ordinary text.

Everything is Spark SQL and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored

# Usual wordings of licence notices, by family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "CC BY-SA 4.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "cc0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Dedicated to the public domain under CC0 1.0.",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL, version 2 or later.",
        "GPLv3 or later",
        "GPLv2 or later",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
        "Lizenziert unter der MIT-Lizenz.",
        "Publicado bajo la licencia MIT.",
        "Distribué sous licence MIT.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "reserved": ("All rights reserved.", "Copyright (c) by the author. All rights reserved.", "No part of this work may be reproduced without written permission of the publisher."),
}
CLASSES = ["none", *NOTICES]
# Ordinary paragraphs that mention such things are the hardest to tell from notices.
MENTIONS = r"(?i)licen[cs]e|copyright|rights reserved|redistribut|permission|public domain|creative commons"

# Ordinary paragraphs the model is trained on, as many again of them with such a mention.
SAMPLE = 5_000
# Documents from which those are chosen.
SAMPLED_DOCUMENTS = 100_000
FEATURES = 1 << 14
# Share of held-out fragments that must be accepted, and least share of word pairs in common
# with a notice.
ACCEPTED = 0.95
CONFIRMED = 0.6


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words of a text, without case and punctuation. The
    text's start and end count as words."""
    plain = F.concat(F.lit("^ "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" $"))
    words = F.split(plain, " ")
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text): the lines of each document that hold a word, by number."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.where(F.col("text").rlike(r"[\p{L}\p{N}]"))


def notices(spark: SparkSession) -> DataFrame:
    rows = [(float(CLASSES.index(family)), text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "label double, notice string")


def notice_pairs(spark: SparkSession) -> Column:
    """The word pairs of all notices, as one constant."""
    pairs = notices(spark).select(F.explode(word_pairs(F.col("notice")))).distinct().collect()
    return F.array(*[F.lit(r[0]) for r in sorted(pairs)])


def training_rows(docs: DataFrame) -> DataFrame:
    """(label, fold, terms): every fragment of a notice with at least three fifths of its
    words, and a fixed pseudo-random choice of ordinary paragraphs. Paragraphs that share two
    word pairs with a notice are left out of the ordinary ones."""
    known = notices(docs.sparkSession)
    words = known.select("label", F.split("notice", " ").alias("w")).withColumn("n", F.size("w"))
    least = F.greatest(F.ceil(F.col("n") * 0.6).cast("int"), F.least("n", F.lit(3)))
    lengths = words.select("*", F.explode(F.sequence(least, "n")).alias("length"))
    starts = lengths.select("*", F.explode(F.sequence(F.lit(1), F.col("n") - F.col("length") + 1)).alias("start"))
    fragments = starts.select("label", F.concat_ws(" ", F.slice("w", F.col("start"), F.col("length"))).alias("text"))

    share = min(1.0, SAMPLED_DOCUMENTS / max(docs.count(), 1))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    lines = paragraphs(some).select("text", F.xxhash64("doc_id", "text").alias("order"))
    picked = lines.orderBy("order", "text").limit(SAMPLE).union(lines.where(F.col("text").rlike(MENTIONS)).orderBy("order", "text").limit(SAMPLE))
    shared = F.size(F.array_intersect(word_pairs(F.col("text")), notice_pairs(docs.sparkSession)))
    ordinary = picked.where(shared < 2).select(F.lit(0.0).alias("label"), "text")
    return fragments.union(ordinary).select("label", F.pmod(F.xxhash64("text"), F.lit(5)).alias("fold"), word_pairs(F.col("text")).alias("terms"))


def probabilities(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Adds `p`, the probability of each class, to rows with `terms`."""
    vectors = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(rows)
    return model.transform(vectors).withColumn("p", vector_to_array("probability")).drop("features", "rawPrediction", "probability", "prediction")


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The model, and the probability from which a family is accepted: the one that
    `ACCEPTED` of the held-out fragments reach for their own family."""
    rows = stored(training_rows(docs), "licence-training")
    fit = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40)
    model = fit.fit(HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(rows.where("fold > 0")))
    held_out = probabilities(rows.where("fold = 0 AND label > 0"), model)
    own = F.element_at("p", F.col("label").cast("int") + 1)
    cut = held_out.agg(F.percentile(own, F.lit(1 - ACCEPTED))).first()[0]
    return model, min(max(cut or 0.5, 0.3), 0.9)


def find_notices(docs: DataFrame, model: LogisticRegressionModel, cut: float) -> DataFrame:
    """(doc_id, paragraph, family, probability, similarity, text) of each paragraph of `docs`
    (doc_id, text) that reads like a licence notice.

    `similarity` is the share of word pairs in common with the nearest notice of the family,
    of the shorter of both. Null and empty texts have no paragraphs. Rows are judged by
    themselves, repeated ones too. Extra columns are ignored.
    """
    rows = paragraphs(docs).withColumn("terms", word_pairs(F.col("text")))
    scored = stored(probabilities(rows, model).where(F.col("p")[0] < 0.5), "possible-notices")
    best = F.array_max(F.slice("p", 2, len(CLASSES) - 1))
    named = scored.select("doc_id", "paragraph", "text", "terms", best.alias("probability"), (F.array_position(F.slice("p", 2, len(CLASSES) - 1), best)).alias("class"))

    known = notices(docs.sparkSession).groupBy(F.col("label").cast("long").alias("class")).agg(F.collect_list(word_pairs(F.col("notice"))).alias("notices"))
    near = F.transform("notices", lambda n: F.size(F.array_intersect("terms", n)) / F.least(F.size("terms"), F.size(n)))
    like_any = F.arrays_overlap("terms", notice_pairs(docs.sparkSession))
    compared = named.where(like_any).join(F.broadcast(known), "class").withColumn("similarity", F.array_max(near))
    family = F.element_at(F.array(*[F.lit(c) for c in NOTICES]), F.col("class").cast("int"))
    sure = (F.col("probability") >= cut) & (F.col("similarity") >= CONFIRMED)
    return compared.select("doc_id", "paragraph", F.when(sure, family).otherwise("unknown").alias("family"), "probability", "similarity", "text")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in any document."""
    docs = read_table(spark, folder, "documents")
    return find_notices(docs, *train(docs))
