"""Periodic runs against a search over all periods."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionkit.llm.periodic_runs import periodic_runs, strip_repeats, strips


def every_run(words, least_words=6, least_repeats=4):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=8))
def test_tiles_hold_every_run(blocks):
    words = [w for block, times in blocks for w in block * times]
    covered = {}
    for strip in strips(np.array(words, np.int64)):
        for period, first, last in strip_repeats(*strip):
            covered.setdefault(period, set()).update(range(first, last))
    for start, period, length in every_run(words):
        assert set(range(start, start + length - period)) <= covered[period]


def test_runs_equal_a_full_search(spark, frame, odd_rows):
    rng = random.Random(8)
    looped = lambda: " ".join(w for _ in range(6) for w in [rng.choice("abc") for _ in range(rng.randint(1, 12))] * rng.randint(1, 9))
    rows = odd_rows + [(1000 + i, looped(), "s") for i in range(150)]
    rows += [(2000, "tick " * 9000, "s"), (2001, " ".join(f"w{i % 700}" for i in range(9000)), "s"), rows[-1]]
    result = periodic_runs(frame(rows)).collect()
    got = sorted(((r.doc.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in result), key=str)
    want = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words) if doc_id not in (2000, 2001, 300) else {2000: [(0, 1, 9000)], 2001: [(0, 700, 9000)], 300: []}[doc_id]
        want.append((doc_id, runs, collapsed(words, runs)))
    assert got == sorted(want, key=str)


def test_empty_table(frame, odd_rows):
    assert periodic_runs(frame(odd_rows).limit(0)).count() == 0
