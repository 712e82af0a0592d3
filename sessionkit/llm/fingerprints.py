"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their frequency. Each of the fingerprint's
samples picks one word together with a level of its weight, by random numbers
that depend on the word alone (Ioffe, 2010). Two texts pick the same with a
probability equal to their generalised Jaccard similarity: the sum over all
words of the smaller weight, divided by the sum of the larger one. So the share
of equal samples estimates that similarity.

For a word of weight S and sample i, with r and c from Gamma(2, 1) and b from
the unit interval, the level is t = floor(ln S / r + b), and the sample is the
word with the smallest ln c - r (t - b + 1).
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.text import whole_text

SAMPLES = 64
_DRAWS = 32
_DIGITS = 4

# Equal words follow each other in a sorted text; a match is a word with its repeats.
_REPEATED_WORD = r"([^ ]+)(?: \1(?![^ ]))*+"


def _exponential(i: int) -> Column:
    """Draw ``i`` of a word from the exponential distribution."""
    return F.expr(f"{32 * math.log(2)}D - ln((shiftrightunsigned(xxhash64(word, {i // 2}), {i % 2 * 32}) & 4294967295) + 0.5D)")


def _sample(i: int) -> Column:
    """The smallest rank of sample ``i``, which tells word and level apart.

    The sum of two exponential draws is a draw from Gamma(2, 1). The draws of a
    word are shared between samples in different pairs, which costs fewer
    logarithms and leaves every single sample's distribution as it is.
    """
    r1, r2, c1, c2 = random.Random(i).sample(range(_DRAWS), 4)
    r, b = f"(draw_{r1} + draw_{r2})", f"((xxhash64(word, {_DRAWS + i}) & 1048575) / 1048576D)"
    return F.expr(f"min(ln(draw_{c1} + draw_{c2}) - {r} * (floor(ln_weight / {r} + {b}) - {b} + 1))")


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``text_sha256`` and ``fingerprint`` (four hex digits per
    sample), one row for each distinct combination of ``keep`` and text.

    Words are separated by ASCII white space and taken as they are. Equal
    texts have equal fingerprints. NULL counts as empty text; texts without
    words have a fingerprint of zeros. An empty table gives no rows.
    """
    body = whole_text(text)
    spaced = F.split(F.regexp_replace(body, r"[\x09-\x0D]", " "), " ")
    words = F.array_join(F.sort_array(spaced), " ")
    runs = F.regexp_extract_all(words, F.lit(_REPEATED_WORD), F.lit(0))
    # The digest is taken before the words are spread over rows, not once per word.
    repeated = docs.select(*keep, F.sha2(body, 256).alias("text_sha256"), runs.alias("runs")).select(
        *keep, "text_sha256", F.explode_outer("runs").alias("run")
    )
    weighted = repeated.withColumn("word", F.substring_index("run", " ", 1)).select(
        *keep, "text_sha256", F.xxhash64("word").alias("word"),
        F.ln((F.octet_length("run") + 1) / (F.octet_length("word") + 1)).alias("ln_weight"),
    )
    drawn = weighted.select("*", *[_exponential(i).alias(f"draw_{i}") for i in range(_DRAWS)])
    samples = drawn.groupBy(*keep, "text_sha256").agg(*[_sample(i).alias(f"rank_{i}") for i in range(SAMPLES)])
    low_bits = [F.when(F.col(f"rank_{i}").isNotNull(), F.xxhash64(f"rank_{i}").bitwiseAND(16**_DIGITS - 1)).otherwise(0) for i in range(SAMPLES)]
    digits = [F.lpad(F.hex(bits), _DIGITS, "0") for bits in low_bits]
    return samples.select(*keep, "text_sha256", F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprint columns, from 0 to 1."""
    same = [(F.substring(a, at, _DIGITS) == F.substring(b, at, _DIGITS)).cast("int") for at in range(1, SAMPLES * _DIGITS, _DIGITS)]
    return sum(same[1:], same[0]) / F.lit(float(SAMPLES))
