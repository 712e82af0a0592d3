"""Archive round trip, and fingerprints against exact similarities."""

import hashlib
import io
import random
from collections import Counter

import pytest
import zstandard

from sessionkit.llm import fingerprints, warc


def test_archives_give_back_every_page(spark):
    rng = random.Random(2)
    body = lambda: "<html><p>" + " ".join(str(rng.random()) for _ in range(rng.randint(5, 40))) + "é</p></html>"
    same = body()
    rows = [(i, f"http://example.org/{i}", body()) for i in range(50)] + [(60 + i, "http://example.org/a b\n", same) for i in range(5)]
    rows += [(70, None, None), (71, "u", ""), (72, "u", "short"), (73, "u", "short"), (80, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.read_archives(warc.archive_pages(pages)).collect()
    assert len(records) == len(rows)
    texts = {i: (t or "").encode() for i, _, t in rows}
    for r in records:
        page = int(r.record_id)
        assert (r.payload_bytes, r.payload_digest) == (len(texts[page]), hashlib.sha256(texts[page]).hexdigest())
        if 60 < page < 65:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "60", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, texts[page])
    assert warc.read_archives(warc.archive_pages(pages.limit(0))).count() == 0


def test_records_are_single_frames_behind_the_dictionary():
    data = [warc.record(str(i), "u", b"<p>page %d</p>" % i * 9, "d", None, "2024-01-01T00:00:00Z") for i in range(40)]
    out = io.BytesIO()
    assert warc.write_archive(out, iter(data)) == 40
    archive = out.getvalue()
    size = int.from_bytes(archive[4:8], "little")
    dictionary, rest, frames = zstandard.ZstdCompressionDict(archive[8 : 8 + size]), archive[8 + size :], []
    while rest:
        frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        frames.append(frame.decompress(rest))
        rest = frame.unused_data
    assert frames == data


def test_equal_samples_estimate_generalised_jaccard(spark, frame, odd_rows):
    rng = random.Random(4)
    # Pairs with a vocabulary of their own each, so that their errors are independent.
    texts = [[f"w{i // 2}-{rng.randrange(60)}" for _ in range(150)] for i in range(100)]
    rows = [(i, " ".join(t), "s") for i, t in enumerate(texts)] + [(i, t, "s") for i, t, _ in odd_rows if i and i >= 200]
    got = {r.doc_id: r for r in fingerprints.fingerprints(frame(rows)).collect()}
    assert {len(r.fingerprint) for r in got.values()} == {256}
    assert got[200].fingerprint == got[201].fingerprint == got[202].fingerprint == "0" * 256
    pairs = [(i, i + 1) for i in range(0, 100, 2)]
    found = spark.createDataFrame([(got[i].fingerprint, got[j].fingerprint) for i, j in pairs], "a string, b string")
    found = [r[0] for r in found.select(fingerprints.likeness("a", "b")).collect()]
    counts = [Counter(t) for t in texts]
    exact = [(counts[i] & counts[j]).total() / (counts[i] | counts[j]).total() for i, j in pairs]
    assert sum(found) / len(found) == pytest.approx(sum(exact) / len(exact), abs=0.03)
    assert max(abs(a - b) for a, b in zip(found, exact)) < 0.35
