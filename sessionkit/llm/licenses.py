"""Licence notices in documents, found by a trained paragraph classifier.

A paragraph is a line of text, and its features are its pairs of neighbouring
words. A notice may also be wrapped over several lines, up to the next blank one. A sparse logistic regression tells the licence families below from each
other and from ordinary text, the class ``unknown``. Its training rows are the
templates, alone and inside ordinary sentences, and paragraphs of the corpus.
Held-out paragraphs calibrate how likely ``unknown`` is. A prediction only counts if the paragraph also shares most of its words with a template of
that family.

Few word pairs keep a weight. A paragraph without any of them is certain to be
``unknown``, so all others can be left aside before any features are made.
Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.text import sample_of, whole_text

UNKNOWN = "unknown"
#: Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "either version 3 of the GNU General Public License, or any later version",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "either version 2 of the GNU General Public License, or any later version",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
#: Both BSD licences begin alike. The one with two clauses has this condition ...
BSD_CLAUSE_2 = "redistributions in binary form must reproduce"
#: ... and the one with three has this one as well.
BSD_CLAUSE_3 = "neither the name of"
SPDX_TAG = "SPDX-License-Identifier:"


def plain(text: Column) -> Column:
    """Lower-case words with single spaces between them; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def word_pairs(line: Column) -> Column:
    """The distinct pairs of neighbouring words of a plain line."""
    words = F.split(F.trim(line), " ")
    firsts = F.slice(words, F.lit(1), F.size(words) - 1)
    return F.array_distinct(F.zip_with(firsts, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b)))


def any_pair(pairs: Iterable[str]) -> str:
    """A pattern that finds any of the word pairs in a plain line. Grouped by
    first letter, so that most words are passed over after one comparison."""
    groups = groupby(sorted(pairs), key=lambda pair: pair[0])
    return r"(?<![^ ])(?:" + "|".join(f"{letter}(?:{'|'.join(pair[1:] for pair in group)})" for letter, group in groups) + r")(?![^ ])"


def notice_chance(model: Model, pairs: Iterable[str], shift: float = 0.0) -> float:
    """Probability that a paragraph with these word pairs is a notice, if the
    score of ``unknown`` is lowered by ``shift``."""
    scores = np.array(model.intercepts) + sum((np.array(model.weights[p]) for p in pairs), np.zeros(len(model.families)))
    return float(1 / (1 + np.exp(np.clip(scores[0] - shift - np.logaddexp.reduce(scores[1:]), -700, 700))))


def calibrated(model: Model, held_out: DataFrame) -> Model:
    """The model with a score of ``unknown`` that makes the mean probability of
    notices in held-out paragraphs equal to their real share. ``held_out`` has
    the ``pairs`` of each paragraph and ``notice``, whether it repeats a template."""
    known = F.array_intersect("pairs", F.array(*map(F.lit, model.weights)))
    groups = held_out.groupBy(F.sort_array(known).alias("known")).agg(F.count("*").alias("n"), F.count_if("notice").alias("notices")).collect()
    n, notices = sum(g.n for g in groups), sum(g.notices for g in groups)
    if not n:
        return model
    share, low, high = (notices + 0.5) / (n + 1), -30.0, 30.0
    for _ in range(40):
        shift = (low + high) / 2
        mean = sum(g.n * notice_chance(model, g.known, shift) for g in groups) / n
        low, high = (low, shift) if mean > share else (shift, high)
    return model._replace(intercepts=[model.intercepts[0] - shift, *model.intercepts[1:]])


class Model(NamedTuple):
    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]


def learn_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rows: int = 1_000, notice_share: float = 0.01) -> Model:
    """The classifier, learned from the templates and from three quarters of the
    paragraphs of about ``rows`` documents. ``notice_share`` is the share of notices
    among paragraphs that it starts from; the other quarter then calibrates how
    likely ``unknown`` is."""
    spark = docs.sparkSession
    families = [UNKNOWN, *TEMPLATES]
    around = ["{}", "this file is part of the project {}", "{} see the licence file for details", "copyright the authors {} all rights reserved"]
    notices = [(float(i), form.format(t)) for i, f in enumerate(families[1:], 1) for t in TEMPLATES[f] for form in around]
    known = spark.createDataFrame(notices, "label double, text string").select("label", word_pairs(plain(F.col("text"))).alias("pairs"))
    lines = sample_of(docs, doc_id, rows).select(F.explode(F.split(plain(whole_text(text)), r"\n")).alias("line"))
    # Corpus paragraphs that repeat a template are no examples of ordinary text.
    signs = "|".join(re.sub(r"[\W_]+", " ", t.lower()).strip() for ts in TEMPLATES.values() for t in ts)
    paragraphs = lines.where(F.trim("line") != "").select("line", F.col("line").rlike(signs).alias("notice"), (F.pmod(F.xxhash64("line"), F.lit(4)) == 0).alias("held_out"))
    usual = paragraphs.where("not notice and not held_out").select(F.lit(0.0).alias("label"), word_pairs(F.col("line")).alias("pairs"))
    bare = spark.createDataFrame([(0.0, s.format("")) for s in around], "label double, text string").select("label", word_pairs(plain(F.col("text"))).alias("pairs"))
    every = known.union(usual).union(bare).persist()
    n_usual = every.where("label = 0").count()
    weight = F.when(F.col("label") > 0, notice_share / len(notices)).otherwise((1 - notice_share) / n_usual)
    vectors = CountVectorizer(inputCol="pairs", outputCol="features", binary=True, minDF=1.0).fit(known)
    rows_ = vectors.transform(every.withColumn("weight", weight * (len(notices) + n_usual)))
    fitted = LogisticRegression(family="multinomial", weightCol="weight", regParam=2e-5, elasticNetParam=1.0, maxIter=60, standardization=False).fit(rows_)
    every.unpersist()
    table = fitted.coefficientMatrix.toArray().T
    weights = {pair: [round(float(w), 6) for w in row] for pair, row in zip(vectors.vocabulary, table) if abs(row).max() > 1e-3}
    model = Model(families, [float(b) for b in fitted.interceptVector], weights)
    return calibrated(model, paragraphs.where("held_out").select("notice", word_pairs(F.col("line")).alias("pairs")))


def tagged_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines that name their licence by an SPDX identifier: no matter of
    likeness. Identifiers without templates here count as ``unknown``."""
    lines = docs.where(F.col(text).contains(SPDX_TAG)).select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    name = F.regexp_replace(F.regexp_extract("line", SPDX_TAG + r"\s*([\w.+-]+)", 1), r"(-only|-or-later|\+)$", "")
    family = F.when(name.isin(*TEMPLATES), name).otherwise(UNKNOWN)
    return lines.where(F.col("line").contains(SPDX_TAG)).select("doc_id", "paragraph", family.alias("family"), F.lit(1.0).alias("probability"), F.lit(1.0).alias("likeness"))


def lines_in_context(text: Column) -> Column:
    """For every line of a plain text: the line before, the line itself and the
    words that follow it up to the next blank line, as far as a notice goes."""
    most = 2 * max(len(re.findall(r"\w+", t)) for ts in TEMPLATES.values() for t in ts)
    trimmed = F.concat(F.lit("\n"), F.regexp_replace(text, r" *\n *", "\n"))
    return F.regexp_extract_all(trimmed, F.lit(rf"(?md)^(?=([^\n]*\n[^\n]*(?:[ \n][^ \n]+){{0,{most}}}))"), F.lit(1))


def wrapped_notices(texts: DataFrame, templates: list[list[str]], least_likeness: float) -> DataFrame:
    """Notices that only come up to ``least_likeness`` over several lines of the
    plain ``text``: ``doc_id``, ``paragraph`` (first line) and the word ``pairs``
    shared with the closest template."""
    # A text that has enough pairs of a template has at least one of its longest,
    # as there are more of these than may be missing.
    may_miss = lambda pairs: int((1 - least_likeness) * len(pairs) + 1e-9)
    signs = any_pair({pair for t in templates for pair in sorted(t, key=len)[-may_miss(t) - 1 :]})
    likely = texts.where(F.regexp_replace("text", r"[ \n]+", " ").rlike(signs))
    # The outer form keeps Spark from splitting all texts to look for empty ones.
    lines = likely.select("doc_id", F.posexplode_outer(lines_in_context(F.col("text"))).alias("paragraph", "context"))
    near = lines.where(F.translate("context", "\n", " ").rlike(signs)).select("doc_id", "paragraph", F.split("context", "\n").alias("lines"))

    shared = lambda pairs, template: F.size(F.array_intersect(pairs, template)) / F.size(template)
    joined = lambda lines: word_pairs(F.array_join(lines, " "))
    after = F.slice("lines", 3, 1 << 30)
    spans = near.where(F.size(after) > 0).select(
        "doc_id", "paragraph", joined(F.slice("lines", 2, 1 << 30)).alias("onward"), joined(after).alias("later"),
        F.when(F.element_at("lines", 1) != "", joined("lines")).alias("earlier"), F.transform(F.slice("lines", 2, 1 << 30), word_pairs).alias("each"),
    )
    # The closest template that the first line has a part in.
    known = F.array(*[F.array(*map(F.lit, t)) for t in templates])
    fits = F.transform(known, lambda t: F.struct(F.when(shared("onward", t) > shared("later", t), shared("onward", t)).otherwise(0.0).alias("likeness"), t.alias("pairs")))
    best = spans.select("*", F.explode_outer(F.array(F.array_max(fits))).alias("best"))
    template = F.col("best.pairs")
    begins = F.coalesce(shared("earlier", template) <= F.col("best.likeness"), F.lit(True))
    one_line_does = F.exists("each", lambda line: shared(line, template) >= least_likeness)
    return best.where((F.col("best.likeness") >= least_likeness) & begins & ~one_line_does).select(
        "doc_id", "paragraph", F.array_intersect("onward", template).alias("pairs")
    )


def scan_licenses(
    docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text", least_likeness: float = 0.6,
    least_notice: float = 0.05,
) -> DataFrame:
    """One row per paragraph that is a licence notice with a probability of at
    least ``least_notice``: ``doc_id``,
    ``paragraph`` (line number from 0), ``family``, ``probability`` (of that
    family) and ``likeness`` (share of the closest template's word pairs that
    the paragraph has).

    A notice wrapped over several lines is reported at its first line; its other
    lines may have rows of their own as ``unknown``. The common beginning of the
    BSD licences is taken for the one whose clauses the document has. A line with
    an SPDX identifier is what it says.
    ``family`` is ``unknown`` if the classifier says so or no template of the
    predicted family comes up to ``least_likeness``. NULL and empty texts and
    empty tables give no rows; repeated rows are reported each time.
    """
    spark = docs.sparkSession
    parts = spark.createDataFrame([(f, t) for f, ts in TEMPLATES.items() for t in ts], "family string, text string")
    templates = parts.select("family", word_pairs(plain(F.col("text"))).alias("pairs")).collect()
    flat = F.regexp_replace("text", r"[ \n]+", " ")
    two_clauses = F.col("text").contains("redistribution") & flat.contains(BSD_CLAUSE_2) & ~flat.contains(BSD_CLAUSE_3)
    texts = docs.select(F.col(doc_id).alias("id"), plain(whole_text(text)).alias("text")).select(F.struct("id", two_clauses.alias("two_clauses")).alias("doc_id"), "text")
    plain_tag = "spdx license identifier"
    lines = texts.select("doc_id", F.posexplode(F.split("text", r"\n")).alias("paragraph", "line")).where(~F.col("line").contains(plain_tag))
    on_one_line = lines.where(F.col("line").rlike(any_pair(model.weights))).select("doc_id", "paragraph", word_pairs(F.col("line")).alias("pairs"))
    found = on_one_line.union(wrapped_notices(texts, [t.pairs for t in templates], least_likeness))

    def numbers(values: list[float]) -> Column:
        return F.array(*[F.lit(float(v)) for v in values])

    entries = [x for pair, weights in model.weights.items() for x in (F.lit(pair), numbers(weights))]
    weight_of = F.create_map(*entries)
    add = lambda total, pair: F.coalesce(F.zip_with(total, F.try_element_at(weight_of, pair), lambda a, b: a + b), total)
    weighted = F.array_intersect("pairs", F.array(*map(F.lit, model.weights)))
    # A generated column is computed once; the filter below would otherwise take
    # in its whole expression at every mention.
    scored = found.select("*", F.explode_outer(F.array(F.aggregate(weighted, numbers(model.intercepts), add))).alias("scores"))
    top = F.array_max("scores")
    names = F.array(*[F.lit(f) for f in model.families])
    predicted = scored.withColumn("predicted", F.element_at(names, F.array_position("scores", top).cast("int"))).withColumn(
        "probability", 1 / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - top))
    )
    not_notice = F.exp(F.element_at("scores", 1) - top) * F.col("probability")
    likeness = F.greatest(F.lit(0.0), F.lit(0.0), *[
        F.when(F.col("predicted") == t.family, F.size(F.array_intersect("pairs", F.array(*map(F.lit, t.pairs)))) / len(t.pairs)) for t in templates
    ])
    family = F.when(F.col("likeness") < least_likeness, UNKNOWN).when(
        (F.col("predicted") == "BSD-3-Clause") & F.col("doc_id.two_clauses"), "BSD-2-Clause"
    ).otherwise(F.col("predicted"))
    confirmed = predicted.where(not_notice <= 1 - least_notice).withColumn("likeness", likeness).select(
        F.col("doc_id.id").alias("doc_id"), "paragraph", family.alias("family"), "probability", "likeness"
    )
    return confirmed.union(tagged_lines(docs, doc_id, text))
