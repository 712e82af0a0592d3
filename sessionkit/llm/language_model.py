"""Perplexity by an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and word pairs over the whole training text. The counts are
stored as sorted arrays of hashes, cut into shards by the first word of a pair,
so that all pairs of a context lie together and a shard never depends on the
size of the corpus. Workers map the arrays into memory and read only the pages
they look at; a model may be larger than a worker's memory.

The probability of a word after another interpolates two levels. On the upper
one a pair's count is discounted by D1, D2 or D3 for a count of one, two or
more; on the lower one a word counts by the number of different words that it
follows, discounted in the same way, and what remains is shared evenly among
all words and one unknown word.

Words are told apart by 32-bit hashes in pairs and by 64-bit hashes in counts.
The shared folder has to be mounted on the workers.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.config import work_dir
from sessionkit.llm.storage import stored
from sessionkit.llm.text import whole_text

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(32)
#: The mark that ends a text; as white space it cannot be a word. It also stands before the first word.
_END = b"\n"
_CHUNK_BYTES = 8_000_000


def token_hashes(text: str) -> np.ndarray:
    """Hashes of the lower-cased (A-Z) words of a text and of its end."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    words.append(_END)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(_END))


def _chunks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of several texts at a time, and the number of tokens of each."""
    held, size = [], 0
    for text in texts:
        held.append(token_hashes(text))
        size += len(text)
        if size > _CHUNK_BYTES:
            yield np.concatenate(held), np.array([len(h) for h in held])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.array([len(h) for h in held])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token behind the one before it; every text starts behind an end mark."""
    before = np.concatenate(([_END_HASH], tokens[:-1]))
    return (before & _LOW) << _HIGH | (tokens & _LOW)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[: len(keys)]
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


class Model(NamedTuple):
    """Where the arrays are, which shards each table has, and the totals that the probabilities need."""

    folder: str
    files: dict[str, frozenset[int]]
    shards: int
    tokens: int
    types: int
    pair_types: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_rest: float


def _save(folder: str, name: str, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
    # Renaming makes a repeated attempt of a task harmless: it writes the same arrays.
    for part, array in (("keys", keys), ("values", values)):
        path = f"{folder}/{name}-{shard}-{part}.npy"
        draft = f"{path}.{uuid.uuid4().hex}"
        with open(draft, "wb") as out:
            np.save(out, array)
        os.replace(draft, path)


# Arrays hold their files open, so a worker keeps only this many shards of tables mapped.
@lru_cache(maxsize=64)
def _mapped(folder: str, name: str, shard: int) -> tuple[np.ndarray, np.ndarray]:
    path = f"{folder}/{name}-{shard}"
    return np.load(f"{path}-keys.npy", mmap_mode="r"), np.load(f"{path}-values.npy", mmap_mode="r")


def _look_up(model: Model, name: str, shards: np.ndarray, keys: np.ndarray, width: int = 1) -> np.ndarray:
    """The values stored for the keys, zero where there are none. A worker that
    cannot see a file of the model fails."""
    out = np.zeros((len(keys), width), np.int64)
    order = np.lexsort((keys, shards))
    cuts = np.flatnonzero(np.diff(shards[order])) + 1
    for places in np.split(order, cuts):
        if len(places) and int(shards[places[0]]) in model.files[name]:
            table = _mapped(model.folder, name, int(shards[places[0]]))
            at = np.minimum(np.searchsorted(table[0], keys[places]), len(table[0]) - 1)
            hit = table[0][at] == keys[places]
            out[places[hit]] = table[1][at[hit]].reshape(-1, width)
    return out if width > 1 else out[:, 0]


def _discounts(n: list[int]) -> tuple[float, ...]:
    """Discounts for counts of 0, 1, 2 and more, from how many entries have a count of 1 to 4."""
    n1, n2, n3, n4 = (max(1, x) for x in n)
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return (0.0, *(min(max(d, 0.05), i - 0.05) for i, d in enumerate(found, 1)))


def train(docs: DataFrame, text: str = "text", docs_per_shard: int = 4_000) -> Model:
    """Counts all texts of ``docs`` and stores the model in the shared folder.
    NULL counts as empty text, which still has an end. Without any text, every
    word gets the probability of an unknown one."""
    uri = urlparse(work_dir(docs.sparkSession, "corpus", f"language-model-{uuid.uuid4().hex}"))
    if uri.scheme not in ("", "file"):
        raise ValueError("the language model needs a mounted folder in spark.checkpoint.dir to be mapped into memory")
    folder, shards = uri.path, 1 + docs.count() // docs_per_shard

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tokens, _ in _chunks(batch["text"]):
                for is_pair, keys in ((False, tokens), (True, _pairs(tokens))):
                    found, counts = np.unique(keys, return_counts=True)
                    shard = (found >> _HIGH if is_pair else found & _LOW) % np.uint64(shards)
                    yield pd.DataFrame({"shard": shard.astype(np.int32), "is_pair": is_pair, "key": found.view(np.int64), "count": counts})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(folder, exist_ok=True)
        parts: dict[tuple[int, bool], list] = {}
        for batch in batches:
            for group, rows in batch.groupby(["shard", "is_pair"]):
                parts.setdefault(group, []).append((rows["key"].to_numpy().view(np.uint64), rows["count"].to_numpy()))
        for (shard, is_pair), arrays in parts.items():
            keys, counts = _summed(*(np.concatenate(a) for a in zip(*arrays)))
            table = "pairs" if is_pair else "words"
            _save(folder, table, shard, keys, counts.astype(np.uint32 if counts.max() < 2**32 else np.uint64))
            yield pd.DataFrame({"what": [f"file {table}"], "key": shard, "n": 1})
            if not is_pair:
                yield pd.DataFrame({"what": ["types", "tokens"], "key": 0, "n": [len(keys), counts.sum()]})
                continue
            starts = np.flatnonzero(np.diff(keys >> _HIGH, prepend=~keys[:1] >> _HIGH))
            sums = [np.add.reduceat(v, starts) for v in (counts, counts == 1, counts == 2, counts > 2)]
            _save(folder, "contexts", shard, (keys >> _HIGH)[starts], np.stack(sums, axis=1).astype(np.int64))
            followed, times = np.unique(keys & _LOW, return_counts=True)
            yield pd.DataFrame({"what": "follows", "key": followed.astype(np.int64), "n": times})
            yield pd.DataFrame({"what": "pairs", "key": range(5), "n": [len(keys), *(int((counts == i).sum()) for i in range(1, 5))]})

    counted = docs.select(whole_text(text).alias("text")).mapInPandas(count, "shard int, is_pair boolean, key long, count long")
    written = counted.repartition(shards, "shard").mapInPandas(write, "what string, key long, n long")
    totals = stored(written.groupBy("what", "key").agg(F.sum("n").alias("n")), "language-model-totals")

    def write_follows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"shard": [], "key": [], "n": []}, dtype=np.int64), *batches]).sort_values("key")
        for shard, part in rows.groupby("shard"):
            _save(folder, "follows", int(shard), part["key"].to_numpy().view(np.uint64), part["n"].to_numpy())
            yield pd.DataFrame({"shard": [shard]})

    follows = totals.where("what = 'follows'").select((F.col("key") % shards).alias("shard"), "key", "n")
    files = {"follows": frozenset(r.shard for r in follows.repartition(shards, "shard").mapInPandas(write_follows, "shard long").collect())}
    of = {(r.what, r.key): r.n for r in totals.where("what <> 'follows'").collect()}
    for table, what in (("words", "words"), ("pairs", "pairs"), ("contexts", "pairs")):
        files[table] = frozenset(key for name, key in of if name == f"file {what}")
    n_follows = {r.n: r.words for r in totals.where("what = 'follows' and n <= 4").groupBy("n").agg(F.count("*").alias("words")).collect()}
    known = totals.where("what = 'follows'").agg(F.count("*")).first()[0]
    words = _discounts([n_follows.get(i, 0) for i in range(1, 5)])
    removed = sum(words[i] * n_follows.get(i, 0) for i in (1, 2)) + words[3] * (known - n_follows.get(1, 0) - n_follows.get(2, 0))
    pair_types = of.get(("pairs", 0), 0)
    return Model(
        folder, files, shards, of.get(("tokens", 0), 0), of.get(("types", 0), 0), pair_types,
        _discounts([of.get(("pairs", i), 0) for i in range(1, 5)]), words, removed / pair_types if pair_types else 1.0,
    )


def token_scores(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count of each token in the training text, and its log10 probability."""
    shards = np.uint64(model.shards)
    low, pairs = tokens & _LOW, _pairs(tokens)
    counts = _look_up(model, "words", low % shards, tokens)
    follows = _look_up(model, "follows", low % shards, low)
    context = _look_up(model, "contexts", (pairs >> _HIGH) % shards, pairs >> _HIGH, 4)
    seen = _look_up(model, "pairs", (pairs >> _HIGH) % shards, pairs)
    word_discounts, pair_discounts = np.array(model.word_discounts), np.array(model.pair_discounts)
    lower = (follows - word_discounts[np.minimum(follows, 3)]) / max(1, model.pair_types) + model.word_rest / (model.types + 1)
    total = np.maximum(context[:, 0], 1)
    rest = np.where(context[:, 0] > 0, context[:, 1:] @ pair_discounts[1:] / total, 1.0)
    return counts, np.log10((seen - pair_discounts[np.minimum(seen, 3)]) / total + rest * lower)


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` and, for each row's whole text, ``n_tokens``, ``n_known``
    (tokens of the training text), ``base_score`` (log10 probability by single
    words, with half a count added to each) and ``score`` (by the model).
    Perplexity is 10 to the power of -score / n_tokens."""

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        out = []
        for tokens, sizes in _chunks(texts):
            counts, logs = token_scores(model, tokens)
            base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(v, starts) for v in ((counts > 0).astype(np.int64), base, logs)]
            out.append(pd.DataFrame(dict(zip(["n_tokens", "n_known", "base_score", "score"], [sizes, *sums]))))
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"n_tokens": [], "n_known": [], "base_score": [], "score": []})

    return docs.select(*keep, scored(whole_text(text)).alias("found")).select(*keep, "found.*")
