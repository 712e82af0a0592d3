"""Toxicity classifier learned from confirmed toxic texts and unlabelled text.

Only toxic examples are trusted. Everything else is unlabelled: mostly clean,
with an unknown part toxic. The classifier minimises the non-negative
positive-unlabelled risk (Kiryo et al., 2017),

    prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic)),

where R+ and R- are the mean losses of calling texts toxic and clean. The
second term estimates the loss on clean texts; as soon as it would fall below
zero, the model has begun to memorise, and the step is turned around.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.text import sample_of, whole_text

_WORDS = re.compile(r"\w+")
#: Lengths of word beginnings that count as features, so that inflected and
#: compound forms of an insult are recognised by what they share.
_BEGINNINGS = (4, 5, 6, 7, 8)


def text_features(text: str) -> list[str]:
    """Beginnings of the distinct words of a text, once for each word."""
    return [b for word in set(_WORDS.findall(text.lower())) for b in {word[:n] for n in _BEGINNINGS}]


def fit_positive_unlabelled(
    rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, n_columns: int, prior: float,
    steps: int = 400, rate: float = 0.05, decay: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model. ``rows`` and ``columns`` name the
    ones that add up to a sparse matrix of counts; ``positive`` marks its confirmed rows."""
    n = len(positive)
    p, u = positive / max(1, positive.sum()), ~positive / max(1, (~positive).sum())
    theta = np.zeros(n_columns + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        score = np.bincount(rows, theta[columns], n) + theta[-1]
        toxic = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)
        clean_risk = u @ as_clean - prior * (p @ as_clean)
        clean_slope = (u - prior * p) * toxic
        slope = prior * p * (toxic - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(columns, slope[rows], n_columns), slope.sum()) + decay * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    # The bias is set so that the mean score of unlabelled text is the prior.
    score = (np.bincount(rows, theta[columns], n))[~positive]
    low, high = -30.0, 30.0
    for _ in range(60 * bool(len(score))):
        bias = (low + high) / 2
        low, high = (low, bias) if np.mean(1 / (1 + np.exp(-np.clip(score + bias, -50, 50)))) > prior else (bias, high)
    return theta[:-1], (low + high) / 2 if len(score) else float(theta[-1])


def learn_toxic_words(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    toxic_rows: int = 5_000, unlabelled_rows: int = 10_000, n_features: int = 2_000, deviations: float = 4.0, least_texts: int = 3,
) -> tuple[dict[str, float], float]:
    """Weights of word beginnings and a bias, learned from texts whose
    ``label`` is 1 and from unlabelled text.

    About ``toxic_rows`` and ``unlabelled_rows`` distinct texts are used at
    most. Features are the up to ``n_features`` word beginnings that are more
    frequent in toxic than in unlabelled texts by at least ``deviations``
    standard deviations and occur in ``least_texts`` toxic texts. The share of toxic texts (the class prior) is that
    among the labels. Without toxic examples the model has no features and
    gives every text a score near zero.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return {}, -10.0
    # One more clean label keeps the share below 1 if all labels are toxic.
    prior = n_toxic / (n_known + 1)

    rows = docs.select(F.col(doc_id).alias("id"), whole_text(text).alias("text"))
    # Only the sampled ids are broadcast, so that no text has to be shuffled.
    chosen = F.broadcast(sample_of(known.where("toxic = 1"), "id", toxic_rows).select("id"))
    toxic = rows.join(chosen, "id", "left_semi").select("text", F.lit(True).alias("positive"))
    unlabelled = sample_of(rows, "id", unlabelled_rows).select("text", F.lit(False).alias("positive"))
    sample = toxic.union(unlabelled).distinct().persist()
    n_positive, n_unlabelled = sample.agg(F.count_if("positive"), F.count_if(~F.col("positive"))).first()
    if not n_positive:
        return {}, -10.0

    def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {flag: Counter(f for t in batch["text"][batch["positive"] == flag] for f in set(text_features(t))) for flag in (True, False)}
            yield pd.DataFrame([(f, n, counts[False][f]) for f, n in counts[True].items()], columns=["feature", "a", "b"])
            yield pd.DataFrame([(f, 0, n) for f, n in counts[False].items() if f not in counts[True]], columns=["feature", "a", "b"])

    in_toxic, usual = F.col("a") / n_positive, (F.col("b") + 1) / (n_unlabelled + 2)
    counted = sample.mapInPandas(count_texts, "feature string, a long, b long").groupBy("feature").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    vocabulary = (
        counted.where(F.col("a") >= least_texts).where(in_toxic - usual >= deviations * F.sqrt(usual * (1 - usual) / n_positive))
        .orderBy(F.desc(F.col("a") * F.log(in_toxic / usual)), "feature").limit(n_features).select("feature")
    )
    names = {r[0]: i for i, r in enumerate(vocabulary.collect())}

    @F.pandas_udf("array<int>")
    def known_features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(names[f] for f in text_features(t) if f in names))

    ones = sample.select("positive", F.xxhash64("text").alias("row"), known_features("text").alias("features")).orderBy("positive", "row").collect()
    sample.unpersist()
    row = np.repeat(np.arange(len(ones)), [len(r.features) for r in ones])
    column = np.array([f for r in ones for f in r.features], np.int64)
    weights, bias = fit_positive_unlabelled(row, column, np.array([r.positive for r in ones], bool), len(names), prior)
    return dict(zip(names, weights.tolist())), bias


def toxicity(text: Column, model: tuple[dict[str, float], float]) -> Column:
    """Estimated probability that a text is toxic, from the words in all of it.
    NULL and empty texts get the score of a text without known features."""
    weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        totals = [bias + math.fsum(weights[f] for f in text_features(t) if f in weights) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(totals, -500, 500))), dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", threshold: float = 0.3, **options) -> DataFrame:
    """The documents whose estimated toxicity stays below ``threshold``."""
    return docs.where(toxicity(F.col(text), learn_toxic_words(docs, labels, text=text, **options)) < threshold)
