"""Fingerprint a text as the multiset of its paragraphs, using a homomorphic hash.

Each paragraph is hashed to a vector of ``LANES`` integers, and the fingerprint is the sum of these
vectors modulo 2**32. It therefore ignores paragraph order but counts duplicates, and can be updated
incrementally by adding or subtracting a paragraph's vector without reading the rest of the text.

The first ``CHECK_LANES`` lanes are uniformly distributed, which makes accidental collisions
negligible. The others are +1 or -1, so the cosine of two sums estimates the overlap of the texts.
The hash is not designed to resist deliberate collision attacks.

All functions use Column expressions: they run in the JVM, row by row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sha2,
    split,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

LANES, CHECK_LANES = 128, 16
MODULUS = 1 << 32

LINE_BREAK = r"\r?\n"


def fingerprint(text: Column, separator: str = LINE_BREAK) -> Column:
    """Split ``text`` on the ``separator`` regex and fingerprint its non-empty paragraphs.

    A null or empty text has no paragraphs and yields the zero vector.
    """

    def add_paragraph(lane_sums: Column, seed: Column) -> Column:
        return transform(
            lane_sums, lambda lane_sum, lane: lane_sum + _lane_value(seed, lane)
        )

    paragraphs = array_remove(split(coalesce(text, lit("")), separator), "")
    seeds = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    zeros = array_repeat(lit(0).cast("long"), LANES)
    return aggregate(
        seeds, zeros, add_paragraph, lambda lane_sums: transform(lane_sums, _to_uint32)
    )


def with_fingerprints(docs: DataFrame, separator: str = LINE_BREAK) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one.

    All rows are preserved, including duplicates and rows without an id. Empty input gives empty output.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text"), separator))


def add(base: Column, delta: Column) -> Column:
    """Return the fingerprint ``base`` after inserting the paragraphs whose fingerprint is ``delta``."""
    return zip_with(base, delta, lambda left, right: _to_uint32(left + right))


def subtract_fingerprint(base: Column, delta: Column) -> Column:
    """Return the fingerprint ``base`` after deleting the paragraphs whose fingerprint is ``delta``."""
    return zip_with(base, delta, lambda left, right: _to_uint32(left - right))


def total(fingerprints: Column) -> Column:
    """Aggregate the fingerprints of a group, such as a source or a shard, into one.

    Map-side partial aggregation lets this scale to groups of any size.
    """
    lane_sums = [
        F.sum(fingerprints[lane].cast("decimal(20,0)")) for lane in range(LANES)
    ]
    return transform(
        array(*lane_sums),
        lambda lane_sum: (zeroifnull(lane_sum) % MODULUS).cast("long"),
    )


def estimate_cosine_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two paragraph multisets from their fingerprints.

    Equal fingerprints score exactly 1, and an empty text scores 0 against any non-empty one. For
    unrelated texts the estimate has a standard deviation of about 0.1.
    """

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(
            left, right, lambda x, y: _to_signed_double(x) * _to_signed_double(y)
        )
        sign_lane_products = F.slice(products, CHECK_LANES + 1, LANES)
        return aggregate(
            sign_lane_products, lit(0.0), lambda acc, product: acc + product
        )

    cosine = try_divide(
        dot(first, second), sqrt(dot(first, first) * dot(second, second))
    )
    clipped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(first == second, 1.0).otherwise(clipped)


def fingerprint_to_hex(fingerprints: Column) -> Column:
    """Format a fingerprint as a lower-case hex string with eight digits per lane."""
    digits = transform(fingerprints, lambda lane: lpad(F.hex(lane), 8, "0"))
    return lower(array_join(digits, ""))


def _lane_value(seed: Column, lane: Column) -> Column:
    lane_hash = xxhash64(lane, seed)
    return (
        when(lane < CHECK_LANES, _to_uint32(lane_hash))
        .when(lane_hash < 0, -1)
        .otherwise(1)
    )


def _to_uint32(value: Column) -> Column:
    return value.bitwiseAND(MODULUS - 1)


def _to_signed_double(value: Column) -> Column:
    return when(value >= MODULUS // 2, value - MODULUS).otherwise(value).cast("double")
