"""Quality rules against the same rules in plain Python, and boilerplate made for the test."""

import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from sessionkit.llm.line_frequency import clean_documents, join_hot, quality_rules, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab \n#é\x0b\x85", max_size=80))
def test_measures_of_a_text(text):
    assert text_measures(text) == measures(text)


def verdicts(rows, most_documents, most_share):
    """Kept and removed words of (text, host) rows."""
    normal = lambda line: re.sub("[0-9]+", "0", " ".join(WORD.findall(line.lower())))
    texts = defaultdict(set)
    for text, host in rows:
        texts[host].add(text or "")
    often = {host: Counter(line for t in found for line in {normal(x) for x in t.split("\n")}) for host, found in texts.items()}
    result = []
    for text, host in rows:
        n, _, _, _, repeated = measures(text or "")
        limit = max(most_documents, most_share * len(texts[host]))
        gone = sum(len(WORD.findall(x)) for x in (text or "").split("\n") if often[host][normal(x)] > limit)
        failed = n < 10 or 100 * repeated > 20 * n
        result.append((gone, failed, not failed and n - gone >= 10 and n - gone >= 0.3 * n))
    return result


def test_verdicts_equal_plain_python(frame, odd_rows):
    footer = "\nAll rights reserved {}, read our terms and come back to this page soon"
    rows = odd_rows + [(400 + i, f"{odd_rows[i][1]}" + footer.format(2000 + i) * (i % 3 > 0), "s1" if i % 2 else None) for i in range(50)]
    result = quality_rules(frame(rows), most_documents=5, most_share=0.1)
    got = sorted(((r.doc.doc_id, r.removed_words, r.base_failed, r.kept) for r in result.collect()), key=str)
    want = [(row[0], *v) for row, v in zip(rows, verdicts([r[1:] for r in rows], 5, 0.1))]
    assert got == sorted(want, key=str)
    assert any(v[1] and not v[2] for v in want)
    cleaned = clean_documents(frame(rows), most_documents=5, most_share=0.1)
    assert cleaned.columns == frame(rows).columns
    assert sorted(str(r[0]) for r in cleaned.select("doc_id").collect()) == sorted(str(v[0]) for v in want if v[3])
    assert cleaned.where("text like '%terms and come%'").count() == 0


def test_join_of_hot_keys(spark):
    rows = spark.createDataFrame([(0, i) for i in range(20_000)] + [(i, i) for i in range(1, 9_000)], "k int, v int")
    found = spark.createDataFrame([(i, i * 2) for i in range(0, 6_000)], "k int, w int")
    assert join_hot(rows, found, ["k"], "inner").count() == 25_999
    assert join_hot(rows, found, ["k"], "left").where("w is null").count() == 3_000


def test_empty_table(frame, odd_rows):
    assert quality_rules(frame(odd_rows).limit(0)).count() == 0
