"""Importance resampling against the same draw in plain Python."""

import hashlib
import math
import re
from zlib import crc32

from sessionkit.llm.resampling import resample, run_buckets, run_pattern

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, target, longest, percent, least_words, buckets=10_000, seed=5):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    runs = lambda w: [crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    def counts(texts):
        found = [0] * buckets
        for text in texts:
            for b in runs(words(text)):
                found[b] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    size, target_size = sum(s) + buckets, sum(t) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * target_size))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        found = runs(words(text))
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words(text)) >= least_words])
    eligible = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_draw_equals_plain_python(spark, frame, odd_rows):
    docs = frame(odd_rows)
    texts = [(i, t) for i, t, _ in odd_rows]
    target = [odd_rows[2][1], odd_rows[7][1], None, ""]
    for longest, percent, least_words in ((1, 10, 20), (2, 50, 1), (3, 100, 0)):
        drawn = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest_run=longest, percent=percent, least_words=least_words, seed=5)
        got = sorted((tuple(r) for r in drawn.select("doc.doc_id", "n_features", "weight", "score", "rank").collect()), key=str)
        assert got == expected(texts, target, longest, percent, least_words)


def test_capitals_and_other_scripts():
    n, found = run_buckets("Été, a1_b\x00C".encode(), [run_pattern(1), run_pattern(2)], 2**31 - 1)
    words = ["Été", "a1", "b", "c"]
    assert n == 4 and found.tolist() == [crc32(w.encode()) % (2**31 - 1) for w in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_empty_tables(spark, frame, odd_rows):
    none = spark.createDataFrame([], "text string")
    assert resample(frame(odd_rows).limit(0), none).count() == 0
    assert resample(frame(odd_rows), none).count() == len(odd_rows)
