"""Exact and near de-duplication against plain Python over small rows."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

from sessionkit.llm.exact_dedup import drop_copies, resolve_copies
from sessionkit.llm.near_dedup import anchors, drop_near_duplicates, near_duplicates, simhash, spanning_links


def test_copies_are_resolved_with_and_without_broadcast(frame, odd_rows):
    groups = defaultdict(list)
    for i, text, _ in odd_rows:
        groups[text or ""].append(i)
    for frequent in (1, 64):
        got = resolve_copies(frame(odd_rows), frequent=frequent).select("doc.doc_id", "text_sha256", "keep_id", "group_size", "kept").collect()
        assert len(got) == len(odd_rows)
        want = Counter()
        for text, ids in groups.items():
            keep = max((i for i in ids if i is not None), default=None)
            want.update((i, hashlib.sha256(text.encode()).hexdigest(), keep, len(ids)) for i in ids)
        assert Counter((r.doc_id, r.text_sha256, r.keep_id, r.group_size) for r in got) == want
        assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)


def test_dropping_copies_keeps_columns_and_handles_no_rows(frame, odd_rows):
    docs = frame(odd_rows)
    assert drop_copies(docs).columns == docs.columns
    assert drop_copies(docs.limit(0)).count() == 0


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_the_shingle_hashes(odd_rows):
    for _, text, _ in odd_rows:
        assert simhash(text or "") & (1 << 64) - 1 == plain_simhash(text or "")


def test_fingerprints_within_three_bits_always_meet():
    rng = np.random.default_rng(1)
    words = rng.integers(-(2**63), 2**63, 3000)
    flipped = words.copy()
    for _ in range(3):
        flipped ^= np.left_shift(np.int64(1), rng.integers(0, 64, 3000))
    a, b = anchors(words), anchors(flipped)
    assert a.shape == (3000, 32)
    assert all(set(x) & set(y) for x, y in zip(a.tolist(), b.tolist()))


def test_links_span_chains():
    chain = np.cumsum(np.left_shift(np.int64(1), np.arange(40)))
    members, roots = spanning_links(np.concatenate([chain, [-1]]), 1)
    assert sorted(members) == sorted(chain[1:]) and set(roots) == {chain[0]}


def components(rows):
    prints = [plain_simhash(t or "") for _, t, _ in rows]
    label = list(range(len(rows)))
    find = lambda i: i if label[i] == i else find(label[i])
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                label[find(i)] = find(j)
    ids = defaultdict(list)
    for i, row in enumerate(rows):
        ids[find(i)].append(row[0])
    return [min((x for x in ids[find(i)] if x is not None), default=None) for i in range(len(rows))], len(ids)


def test_near_duplicates_match_comparing_all_pairs(frame, odd_rows):
    base = odd_rows[-4][1]
    words = base.split()[:300]
    edited = [(400 + i, " ".join(words[: 7 * i] + ["changed"] + words[7 * i + 1 :]), "s1") for i in range(30)]
    rows = odd_rows + edited
    labels, groups = components(rows)
    got = near_duplicates(frame(rows)).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter((r[0], c) for r, c in zip(rows, labels))
    kept = drop_near_duplicates(frame(rows))
    assert kept.count() == groups and kept.columns == frame(rows).columns


def test_near_duplicates_of_nothing(frame):
    assert near_duplicates(frame([])).count() == 0
    assert drop_near_duplicates(frame([])).count() == 0
