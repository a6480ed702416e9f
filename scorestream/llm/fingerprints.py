"""Document fingerprints by SimHash, in DataFrame expressions only.

Every pair of neighbouring words is a term that weighs as much as it occurs.
Its 64-bit hash votes for or against each bit; the majority makes the
fingerprint. Fingerprints within a Hamming radius are found in tables keyed by
blocks of their bits: of ``blocks`` blocks at most ``radius`` can differ, so
two near fingerprints agree on all blocks of at least one table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
HALF = BITS // 2
#: One counter in each half of a long, so that one sum counts two bits.
TWO_COUNTERS = (1 << HALF) | 1
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def add_fingerprints(docs: DataFrame, key: str, texts: dict[str, str]) -> DataFrame:
    """One row per ``key`` with the fingerprint of each text column.

    ``texts`` maps text columns to the names of their fingerprints. Null texts
    count as empty; equal texts have equal fingerprints. Rows that share a key
    are taken as parts of one document.
    """
    named = F.array(*(F.struct(F.lit(name).alias("name"), F.col(text).alias("body")) for text, name in texts.items()))
    bodies = docs.select(F.col(key).alias("key"), F.inline(named))
    words = F.split(F.coalesce("body", F.lit("")), WHITE_SPACE)
    following = F.slice("words", F.lit(2), F.size("words"))
    terms = bodies.select("key", "name", words.alias("words")).select(
        "key", "name", F.explode(F.zip_with("words", following, lambda one, next_: F.xxhash64(one, next_))).alias("term")
    )
    votes = [F.sum(F.shiftright("term", bit).bitwiseAND(F.lit(TWO_COUNTERS))).alias(f"votes_{bit}") for bit in range(HALF)]
    counted = terms.groupBy("key", "name").agg(F.count(F.lit(1)).alias("terms"), *votes)

    def majority(bit: int) -> Column:
        both = F.col(f"votes_{bit % HALF}")
        votes_for = F.shiftrightunsigned(both, HALF) if bit >= HALF else both.bitwiseAND(F.lit((1 << HALF) - 1))
        return F.when(votes_for * 2 > F.col("terms"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))

    fingerprint = reduce(Column.bitwiseOR, map(majority, range(BITS)))
    each = counted.select("key", "name", fingerprint.alias("fingerprint"))
    columns = [F.max(F.when(F.col("name") == name, F.col("fingerprint"))).alias(name) for name in texts.values()]
    return each.groupBy("key").agg(*columns).withColumnRenamed("key", key)


def likeness(one: str | Column, other: str | Column) -> Column:
    """Share of bits on which two fingerprints agree."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def as_hex(fingerprint: str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def block_masks(radius: int, blocks: int) -> list[int]:
    """Signed masks of the bits that each table compares: all choices of ``blocks - radius`` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """All pairs ``(query, fingerprint, distance)`` of the two inputs' first columns within ``radius`` bits.

    Both inputs are taken as sets of fingerprints; nulls match nothing. More
    blocks mean more tables with fewer chance matches each.
    """
    masks = block_masks(radius, blocks or radius + 2)

    def tables(values: DataFrame, name: str) -> DataFrame:
        column = values.columns[0]
        distinct = values.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.posexplode(F.array(*(F.col(name).bitwiseAND(F.lit(mask)) for mask in masks))).alias("table", "block")
        return distinct.select(name, keys)

    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    # A pair that agrees in several tables is taken from the first of them.
    first = F.coalesce(*(F.when(differing.bitwiseAND(F.lit(mask)) == 0, F.lit(i)) for i, mask in enumerate(masks)))
    pairs = tables(queries, "query").join(tables(table, "fingerprint"), ["table", "block"])
    near = pairs.where((F.bit_count(differing) <= radius) & (F.col("table") == first))
    return near.select("query", "fingerprint", F.bit_count(differing).alias("distance"))
