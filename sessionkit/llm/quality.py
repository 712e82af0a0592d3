"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a dozen measures of its whole length. The model adds up
one lookup table per measure and one per selected pair of measures. The tables
are learned by cyclic boosting: in each round every measure in turn gets a small
tree fitted to what the others leave unexplained, and the tree is added to its
table. A score is therefore a sum of table cells, and each table can be read to
see what the model does.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from sessionkit.llm.text import sample_of, whole_text

MEASURES = [
    "words", "bytes per word", "distinct words", "most frequent word", "repeated neighbours", "repeated lines",
    "words per line", "capitals", "digits", "symbols", "full stops", "non-ASCII bytes",
]
_PUNCTUATION = b".,;:'\"()-?"
_SYMBOLS = [c for c in range(33, 127) if not chr(c).isalnum() and c not in _PUNCTUATION]


def measures(text: str) -> np.ndarray:
    """The measures of one text, in the order of ``MEASURES``."""
    data = text.encode("utf-8", "replace")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    if not words:
        return np.zeros(len(MEASURES))
    n, size = len(words), len(data)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, letters = bytes_of[65:91].sum(), bytes_of[65:91].sum() + bytes_of[97:123].sum()
    return np.array([
        np.log1p(n), size / n, len(counts) / n, max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines), n / len(lines), capitals / max(1, letters), bytes_of[48:58].sum() / size,
        bytes_of[_SYMBOLS].sum() / size, bytes_of[46] / n, bytes_of[128:].sum() / size,
    ])


class Model(NamedTuple):
    """Bin edges per measure, a table per measure, and tables of pairs, whose
    bins are those of the measures taken ``coarse`` at a time."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]
    intercept: float
    coarse: int

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = _binned(x, self.edges)
        total = self.intercept + sum(table[bins[:, i]] for i, table in enumerate(self.tables))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[:, i] // self.coarse, bins[:, j] // self.coarse]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(edges)], axis=1)


def _leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + 1.0)


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> int:
    """Number of leading bins that the best split puts on its left side."""
    left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left**2 / (left_weight + 1) + (slope.sum() - left) ** 2 / (weight.sum() - left_weight + 1)
    return int(np.argmax(gain)) + 1 if len(gain) else len(slope)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree of the given depth."""
    if depth == 0 or len(slope) < 2:
        return np.full(len(slope), _leaf(slope.sum(), weight.sum()))
    cut = _best_cut(slope, weight)
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per cell of the best tree that splits each of two measures once,
    both at once, as an interaction need not show in either measure alone."""
    left = np.stack([slope, weight]).cumsum(axis=1)[:, :-1]
    rows = np.stack([left, left[:, -1:] + np.stack([slope, weight])[:, -1:] - left], axis=1)
    low = rows.cumsum(axis=3)[..., :-1]
    quarters = np.stack([low, rows.sum(axis=3, keepdims=True) - low], axis=2)
    gain = (quarters[0] ** 2 / (quarters[1] + 1)).sum(axis=(0, 1))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = _leaf(quarters[0, :, :, i, j], quarters[1, :, :, i, j])
    side = lambda cut, n: (np.arange(n) > cut).astype(int)
    return values[np.ix_(side(i, slope.shape[0]), side(j, slope.shape[1]))]


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, coarse: int = 4, n_pairs: int = 6, rounds: int = 120, rate: float = 0.15) -> Model:
    """The model for measures ``x`` and labels ``y`` (0 or 1)."""
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]
    binned, small = _binned(x, edges), bins // coarse
    share = (y.sum() + 1) / (len(y) + 2)
    tables, intercept = np.zeros((x.shape[1], bins)), float(np.log(share / (1 - share)))
    total = np.full(len(y), intercept)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(tables):
            step = rate * _tree(*(np.bincount(binned[:, i], v, bins) for v in unexplained()))
            table += step
            total += step[binned[:, i]]

    cells = {(i, j): binned[:, i] // coarse * small + binned[:, j] // coarse for i, j in combinations(range(x.shape[1]), 2)}
    grid = lambda pair, v: np.bincount(cells[pair], v, small * small).reshape(small, small)
    slope, weight = unexplained()
    gains = {pair: float(np.sum(_pair_tree(grid(pair, slope), grid(pair, weight)) * grid(pair, slope))) for pair in cells}
    pairs = {pair: np.zeros((small, small)) for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]}
    for _ in range(rounds // 2):
        for pair, table in pairs.items():
            step = rate * _pair_tree(*(grid(pair, v) for v in unexplained()))
            table += step
            total += step.ravel()[cells[pair]]
    return Model(edges, tables, pairs, intercept, coarse)


@F.pandas_udf(ArrayType(DoubleType()))
def _measured(texts: pd.Series) -> pd.Series:
    return pd.Series([measures(t) for t in texts])


def learn_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = 20_000
) -> Model | None:
    """The model for ``label`` (1 for good text), learned from about ``rows``
    labelled documents at most; None if no labelled document exists. NULL
    labels are left out; of contradicting labels of one id the higher counts."""
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
    # Only the sampled labels are broadcast, so that no text has to be shuffled.
    chosen = docs.select(F.col(doc_id).alias("id"), whole_text(text).alias("text")).join(F.broadcast(sample_of(known, "id", rows)), "id")
    found = chosen.select("label", _measured("text").alias("x")).toPandas()
    return fit(np.stack(found["x"]), found["label"].to_numpy(float)) if len(found) else None


def quality(text: Column, model: Model | None) -> Column:
    """Estimated probability that a text is good. NULL counts as empty text,
    which is scored like any other; without a model the score is 0.5."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(model.score(np.stack([measures(t) for t in texts])))

    return score(F.coalesce(text, F.lit("")))
