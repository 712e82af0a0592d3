import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size string, doc string, word string"


@pytest.fixture(scope="session")
def frame(spark):
    """Builds documents from (id, text, source) rows, with extra columns whose
    names the operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), None, "x", None, "y") for i, t, s in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: NULLs, empty ones, ties, repeated rows, a very long text."""
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))
    rows = [(i, prose(rng.randint(1, 60)), f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, rows[0][1], "s0") for i in range(40)]
    rows += [(200, None, "s1"), (201, "", None), (202, " \t\n", "s1"), (None, "no id here", None), (None, None, None)]
    rows += [(300, prose(9000), "s2"), (301, "größer ÉTÉ x", "s2"), rows[5], rows[5]]
    return rows
