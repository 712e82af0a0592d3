"""Near-duplicate detection by SimHash fingerprints and anchor points.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes
of its word shingles. Two fingerprints link if at most three bits differ.

To find the links, fingerprints meet at anchor points instead of being
compared with each other. Of three differing bits at most one falls into one
of the two halves of the fingerprint. In each half 31 bits are covered by the
(31, 26) Hamming code: every 31-bit word lies within one bit of exactly one of
its 2^26 code words. So if a fingerprint is copied to every code word within
the covering radius plus one (two bits: 16 code words at most), a linked pair
meets at the code word nearest to either of them. Fingerprints that share an
anchor are compared exactly, and tied together by links to the smallest
fingerprint they reach there, never by all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.storage import stored
from sessionkit.llm.text import whole_text
from sessionkit.operators.components import connected_components

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_HALF_BITS = 31


def simhash(text: str, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit number.

    A-Z are lower-cased; shingles are ``shingle`` consecutive words joined by
    single spaces, repeats included, hashed with XXH64 (seed 42). A text with
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = b" ".join(text.encode("utf-8", "replace").translate(_LOWER).split())
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(words)]))
    n = max(1, len(starts) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(words[a:b], 42) for a, b in spans), np.uint64, n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def anchors(fingerprints: np.ndarray) -> np.ndarray:
    """Per fingerprint the anchors of both halves within two bits, a row of 32
    numbers. A word that is itself a code word has one anchor, given 16 times."""
    places = np.arange(1, _HALF_BITS + 1)
    out = []
    for half in (0, 1):
        word = (fingerprints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & (2**_HALF_BITS - 1)
        # The syndrome names the one bit in which the word differs from its code word.
        syndrome = np.zeros(len(word), np.int64)
        for place in places:
            syndrome ^= ((word >> (place - 1)) & 1) * place
        # Flipping two places whose numbers combine to the syndrome reaches a code word too.
        partner = syndrome[:, None] ^ places
        flips = (1 << (places - 1)) | np.where(partner > 0, 1 << np.maximum(partner - 1, 0), 0)
        flips = np.where((partner < places) & (syndrome > 0)[:, None], flips, 0)
        reached = word[:, None] ^ flips
        found = np.sort(np.where(flips > 0, reached, -1), axis=1)[:, -16:]
        out.append(np.where((syndrome == 0)[:, None], word[:, None], found) | (half << 32))
    return np.concatenate(out, axis=1)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Of signed numbers numpy would count the bits of the absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(words: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all ``words`` (distinct) which reach each other in steps
    of at most ``distance`` bits: each word with the smallest of its group."""
    left, members, roots = np.sort(words), [], []
    while len(left) > 1:
        root, left, open_ends = left[0], left[1:], [left[0]]
        while open_ends and len(left):
            near = differing_bits(left, open_ends.pop()) <= distance
            if near.any():
                members.append(left[near])
                roots.append(np.full(len(members[-1]), root))
                open_ends.extend(members[-1])
                left = left[~near]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *members]), np.concatenate([empty, *roots])


def _links_at_anchors(distance: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by anchor; the last anchor of a batch may go on in the next.
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            anchor, word = batch["anchor"].to_numpy(), batch["fingerprint"].to_numpy()
            if not len(anchor):
                continue
            cut = np.searchsorted(anchor, anchor[-1])
            if cut or (held and held[0][0][0] != anchor[0]):
                yield links([*held, (anchor[:cut], word[:cut])])
                held = []
            held.append((anchor[cut:], word[cut:]))
        if held:
            yield links(held)

    def links(parts) -> pd.DataFrame:
        anchor, word = (np.concatenate(x) for x in zip(*parts))
        edges = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
        starts, sizes = edges[:-1], np.diff(edges)
        pairs = starts[sizes == 2]
        close = pairs[differing_bits(word[pairs], word[pairs + 1]) <= distance]
        members, roots = [word[close]], [word[close + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found = spanning_links(word[start : start + size], distance)
            members.append(found[0])
            roots.append(found[1])
        return pd.DataFrame({"member": np.concatenate(members), "root": np.concatenate(roots)})

    return compare


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """One row per input row: ``doc_id``, ``text_hash`` (of the text as it
    is), ``fingerprint`` (signed number), ``component`` (the smallest
    fingerprint reachable over links of at most ``distance``, up to 3,
    differing bits) and ``component_id``, the smallest id of that component.

    NULL counts as empty text; texts without words share fingerprint zero and
    link like any others. Repeated rows stay repeated. NULL ids never become a
    component's id unless it has no other. An empty table gives no rows.
    """
    if not 0 <= distance <= 3:
        raise ValueError("anchors reach fingerprints that differ in at most 3 bits")

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    @F.pandas_udf("array<long>")
    def near_anchors(words: pd.Series) -> pd.Series:
        return pd.Series(list(anchors(words.to_numpy())))

    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.xxhash64(whole_text(text)).alias("text_hash"),
            fingerprint(whole_text(text)).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    meeting = distinct.select("fingerprint", F.explode(F.array_distinct(near_anchors("fingerprint"))).alias("anchor"))
    links = (
        meeting.repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(_links_at_anchors(distance), "member long, root long")
    )
    members = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the last join is between plain tables and a very common
    # fingerprint can be split over several tasks.
    labels = stored(classes.join(ids, "component").select("fingerprint", "component", "component_id"), "labels")
    return rows.join(labels, "fingerprint")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The input with one document of each group of near duplicates: the one
    with the smallest id. Of rows that repeat this id and its text, one stays."""
    groups = near_duplicates(docs, doc_id, text, **options)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    keys = groups.groupBy("component").agg(first.alias("first")).select(F.struct("first.doc_id", "first.text_hash").alias("key"))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(whole_text(text)).alias("text_hash")).alias("key"),
    )
    return rows.join(keys, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
