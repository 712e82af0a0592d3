"""Words of a text, as every size and count of this package takes them, and samples of documents."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: str) -> Column:
    """The text column with NULL read as empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str) -> Column:
    """Number of words as a long; NULL has none."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space unchanged."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def sample_of(docs: DataFrame, doc_id: str, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of their id."""
    share = min(1.0, rows / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(1 << 20)) < int(share * (1 << 20)))


def split_words(text: str) -> list[bytes]:
    """The words of a text in UTF-8; bytes are split at exactly the white space of :data:`WORD`."""
    return text.encode().split()


def word_codes(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words, from 0 in order of appearance."""
    codes = defaultdict(count().__next__)
    return np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
