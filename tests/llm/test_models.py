"""Held-out accuracy of the classifiers and exactness of the language model.
The words that stand for insults are made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sessionkit.llm import language_model, licenses, quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghiklmnoprst") for _ in range(rng.randint(3, 7))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        toxic, good = int(i % 6 == 0), int(i % 5 != 0)
        if toxic:
            text[3] = rng.choice(["zonkhead", "zonkheads", "wuzzler"])
        if not good:
            text = [w + "###" for w in text]
        rows.append((i, " ".join(text), toxic, good))
    rows += [(1000, None, None, None), (1001, "", 0, 1), (1002, "", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


def held_out_accuracy(rows, label, threshold):
    rows = [r for r in rows if r.doc_id % 7 == 0 and r.doc_id < 1000]
    return sum((r.score >= threshold) == (r[label] == 1) for r in rows) / len(rows)


def test_toxic_words_are_learned_without_clean_examples(labelled):
    model = toxicity.learn_toxic_words(labelled.select("doc_id", "text"), labelled.where("doc_id % 7 <> 0"))
    rows = labelled.withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    assert held_out_accuracy(rows, "toxic", 0.3) > 0.97
    assert all(0 <= r.score < 0.3 for r in rows if not r.text)


def test_toxicity_without_examples_keeps_everything(labelled):
    none = labelled.limit(0)
    assert toxicity.drop_toxic(labelled, none).count() == labelled.count()
    assert toxicity.drop_toxic(none, labelled).count() == 0


def test_quality_tables_separate_held_out_texts(labelled):
    model = quality.learn_quality(labelled, labelled.where("doc_id % 7 <> 0"))
    rows = labelled.withColumn("score", quality.quality(F.col("text"), model)).collect()
    assert held_out_accuracy(rows, "quality", 0.7) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert quality.learn_quality(labelled, labelled.limit(0)) is None
    assert labelled.select(quality.quality(F.col("text"), None).alias("s")).distinct().count() == 1


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000], n_pairs=1)
    assert list(model.pairs) == [(0, 1)]
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_license_notices_are_found_and_ordinary_text_is_not(frame, odd_rows):
    lines = {"Apache-2.0": "Licensed under the Apache License, Version 2.0.", "MIT": "released under the MIT license"}
    rows = odd_rows + [(500, f"some text\n{lines['MIT']}\nmore text", "a"), (501, lines["Apache-2.0"], "a"), (502, "the version of the licence to use", "a")]
    docs = frame(rows)
    found = licenses.scan_licenses(docs, licenses.learn_licenses(docs)).where("family <> 'unknown'").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(500, 1, "MIT"), (501, 0, "Apache-2.0")]


def test_notices_wrapped_over_lines_are_found_once_at_their_first_line(frame, odd_rows):
    bsd = """# Copyright the authors
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    mit = """Some words about it
Permission is hereby granted, free of
charge, to any person obtaining a copy
of this software and associated
documentation files (the "Software"), to deal
Licensed under CC BY 4.0."""
    lesser = gpl.replace("GNU General", "GNU Lesser General")
    docs = frame(odd_rows + [(500, bsd, "a"), (501, gpl, "a"), (504, lesser, "a"), (502, mit, "a"), (503, "Released under the\n\nMIT License", "a")])
    found = licenses.scan_licenses(docs, licenses.learn_licenses(docs)).where("family <> 'unknown'").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [
        (500, 2, "BSD-3-Clause"), (501, 1, "GPL-3.0"), (502, 1, "MIT"), (502, 5, "CC-BY-4.0"), (504, 1, "LGPL-3.0"),
    ]


def test_licence_versions_and_identifiers(frame, odd_rows):
    """The usual wordings, shortened where the rest does not matter."""
    lesser = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must
   reproduce the above copyright notice."""
    third = "\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse products."
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    texts = {
        600: (lesser.format("2.1"), "LGPL-2.1"), 601: (lesser.format("3"), "LGPL-3.0"), 602: (bsd, "BSD-2-Clause"), 603: (bsd + third, "BSD-3-Clause"),
        604: (isc, "ISC"), 605: ("// SPDX-License-Identifier: MIT", "MIT"), 606: ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        607: ("SPDX-License-Identifier: Zlib", "unknown"),
    }
    docs = frame(odd_rows + [(i, text, "a") for i, (text, _) in texts.items()])
    found = licenses.scan_licenses(docs, licenses.learn_licenses(docs)).where("doc_id >= 600 and paragraph = 0").collect()
    assert {r.doc_id: r.family for r in found} == {i: family for i, (_, family) in texts.items()}


def test_unknown_is_calibrated_on_held_out_paragraphs(spark):
    """A model that calls every second such paragraph a notice, of which one in ten is."""
    model = licenses.Model(["unknown", "MIT"], [5.0, 0.0], {"mit license": [-5.0, 0.0]})
    held_out = spark.createDataFrame([(["mit license", "a b"], i % 10 == 0) for i in range(1000)], "pairs array<string>, notice boolean")
    assert licenses.notice_chance(model, ["mit license"]) == pytest.approx(0.5)
    assert licenses.notice_chance(licenses.calibrated(model, held_out), ["mit license"]) == pytest.approx(0.1, abs=0.001)
    assert licenses.calibrated(model, held_out.limit(0)) == model


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lower.translate({c: " " for c in range(9, 14)}).split(" ") if w] + ["\n"]


def test_language_model_counts_exactly_and_sums_to_one(frame, odd_rows):
    docs = frame(odd_rows)
    model = language_model.train(docs.where("doc_id % 2 = 0"), docs_per_shard=9)
    counts = Counter(w for i, t, _ in odd_rows if i is not None and i % 2 == 0 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (n, v)
    scores = {r.doc_id: r for r in language_model.score(docs.where("doc_id is not null"), model).collect()}
    for i, text, _ in odd_rows:
        if i is not None:
            words = tokens(text)
            base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
            assert (scores[i].n_tokens, scores[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
            assert scores[i].base_score == pytest.approx(base)
    every = np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in [*counts, "never seen"]], np.uint64)
    for context in (*list(counts)[:3], "never seen", "\n"):
        pairs = np.full(2 * len(every), xxhash.xxh3_64_intdigest(context.encode()), np.uint64)
        pairs[1::2] = every
        assert (10 ** language_model.token_scores(model, pairs)[1][1::2]).sum() == pytest.approx(1)


def kneser_ney(training, text):
    """log10 probability of a text by interpolated modified Kneser-Ney over word pairs."""
    pairs = Counter(pair for t in training for pair in zip(["\n", *tokens(t)], tokens(t)))
    words = {w for _, w in pairs}
    follows = Counter(w for _, w in pairs)

    def discounts(counts):
        n = [max(1, sum(c == i for c in counts.values())) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0.0] + [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3)]

    upper, lower = discounts(pairs), discounts(follows)
    spare = sum(lower[min(n, 3)] for n in follows.values()) / len(pairs)
    after = {}
    for (context, _), n in pairs.items():
        after.setdefault(context, []).append(n)
    total = 0.0
    for context, word in zip(["\n", *tokens(text)], tokens(text)):
        p = (follows[word] - lower[min(follows[word], 3)]) / len(pairs) + spare / (len(words) + 1)
        if context in after:
            n, counts = pairs[context, word], after[context]
            p = (n - upper[min(n, 3)] + sum(upper[min(c, 3)] for c in counts) * p) / sum(counts)
        total += math.log10(p)
    return total


def test_language_model_equals_kneser_ney_in_many_shards(frame):
    import os

    from sessionkit.llm.language_model import token_hashes, token_scores

    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{min(int(x), 60)}" for x in rng.exponential(12, rng.integers(0, 40))) for _ in range(120)] + [None, "never seen before"]
    docs = frame([(i, t, "s") for i, t in enumerate(texts)])
    model = language_model.train(docs.where("doc_id < 100"), docs_per_shard=1)
    assert model.shards == 101
    got = {r.doc_id: r.score for r in language_model.score(docs, model).collect()}
    assert all(got[i] == pytest.approx(kneser_ney(texts[:100], t)) for i, t in enumerate(texts))
    before = len(os.listdir("/proc/self/fd"))
    every = np.concatenate([token_hashes(t or "") for t in texts])
    token_scores(model, every)
    assert len(os.listdir("/proc/self/fd")) < before + 200
    with pytest.raises(FileNotFoundError):
        token_scores(model._replace(folder="/not mounted"), every)


def test_language_model_without_text(frame):
    model = language_model.train(frame([]))
    row = language_model.score(frame([(1, "a b", "s")]), model).first()
    assert row.n_known == 0 and math.isfinite(row.score)
