"""Source mix and packing against plain Python over small rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sessionkit.llm.mixing import mix, mixed_documents
from sessionkit.llm.packing import best_plan, pack, plan_sequences


def n_words(text):
    return len([w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w])


def shared_out(sizes, weights, share, most):
    """Targets by handing out what is left again and again."""
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        if not open_:
            break
        part = left / sum(weights[s] for s in open_)
        for s in open_:
            extra = min(part * weights[s], most * sizes[s] - target[s])
            target[s] += extra
            left -= extra
    return target


def test_every_source_gives_its_target(frame, odd_rows):
    got = mix(frame(odd_rows)).select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken").collect()
    assert len(got) == len(odd_rows)
    sizes = defaultdict(int)
    for _, text, source in odd_rows:
        sizes[source] += n_words(text)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shared_out(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2.0)
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = mix(frame(odd_rows).repartition(7)).select("doc.doc_id", "size", "taken").collect()
    assert Counter((r.doc_id, r.size, r.taken) for r in got) == Counter(map(tuple, again))


def test_mixed_documents_hold_the_words_taken(frame, odd_rows):
    docs = frame(odd_rows)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = mix(docs).agg(F.sum("taken")).first()[0]
    assert sum(n_words(r.text) for r in mixed.select("text").collect()) == taken
    assert mixed_documents(docs.limit(0)).count() == 0


def one_by_one(lengths, longest):
    """Best-fit decreasing, piece by piece, with sequences of one length."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        gap = min(fits) if fits else longest
        if fits:
            gaps.remove(gap)
        gaps.append(gap - n)
    return sorted(longest - g for g in gaps)


def test_plan_equals_packing_piece_by_piece():
    rng = random.Random(5)
    for _ in range(20):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 200))]
        plan = plan_sequences(Counter(lengths), [64], [64], {64: 64.0})
        filled = Counter()
        placed = Counter()
        for length, rank, first, each, _ in plan.steps.tolist():
            following = [s[1] for s in plan.steps.tolist() if s[0] == length and s[1] > rank]
            for i in range((min(following) if following else Counter(lengths)[length]) - rank):
                filled[first + i // each] += length
                placed[length] += 1
        assert placed == Counter(lengths) and sorted(filled.values()) == one_by_one(lengths, 64)


def contents(plan, counts):
    """Tokens in every sequence of a plan, by looking up each single piece."""
    filled = Counter()
    for length, n in counts.items():
        steps = sorted(s for s in plan.steps.tolist() if s[0] == length)
        for number in range(n):
            _, rank, first, each, _ = max(s for s in steps if s[1] <= number)
            filled[first + (number - rank) // each] += length
    return filled


def test_several_lengths_cost_what_their_contents_need():
    rng, lengths = random.Random(6), [8, 24, 64]
    costs = {n: float(n) for n in lengths}
    for _ in range(40):
        counts = Counter(rng.randint(1, 64) for _ in range(rng.randint(1, 60)))
        plans = [plan_sequences(counts, lengths, opened, costs) for opened in ([64], [8, 64], [24, 64], [8, 24, 64])]
        for plan in plans:
            filled = contents(plan, counts)
            assert sum(filled.values()) == sum(n * c for n, c in counts.items()) and max(filled.values()) <= 64
            assert plan.cost == sum(min(n for n in lengths if n >= used) for used in filled.values())
        assert best_plan(counts, lengths, costs).cost == min(plan.cost for plan in plans)


def test_shorter_sequences_are_opened_where_they_cost_less():
    lengths = [1024, 2048, 4096]
    costs = {n: float(n) for n in lengths}
    pieces = {1100: 1, 900: 2}
    assert plan_sequences(pieces, lengths, [4096], costs).cost == 4096
    best = best_plan(pieces, lengths, costs)
    assert best.cost == 3072 and sorted(best.runs[:, 1].tolist()) == [1024, 2048]


def test_pieces_cover_documents_and_do_not_overlap(frame, odd_rows):
    docs = frame(odd_rows).where("doc_id is not null").dropDuplicates(["doc_id"])
    got = pack(docs, F.size(F.split("text", " ")), lengths=(64, 128, 512)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        if r.sequence_id is None:
            assert r.length == 0
            continue
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id, r.sequence_length].append((r.offset, r.length))
    assert len({s for s, _ in by_sequence}) == len(by_sequence)
    for doc in docs.collect():
        spans = sorted(by_doc.get(doc.doc_id, []))
        assert sum(n for _, n in spans) == (0 if doc.text is None else len(doc.text.split(" ")))
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
    for (_, length), spans in by_sequence.items():
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
        used = sum(n for _, n in spans)
        assert length == min(x for x in (64, 128, 512) if x >= used)


def test_packing_nothing(frame):
    assert pack(frame([]), F.length("text")).count() == 0
