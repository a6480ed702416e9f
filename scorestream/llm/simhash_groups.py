"""Near-duplicate groups by SimHash and a generalised pigeonhole search.

Two 64-bit fingerprints are linked if they differ in at most ``radius`` bits.
The search splits the bits into parts and gives each part a threshold of its
own. If the thresholds add up to ``radius - parts + 1``, any two linked
fingerprints agree on some part to within its threshold, so looking up each
part's neighbourhood finds every link. Bits that rise and fall together share
a part, and a dynamic programme picks the thresholds with the fewest expected
candidates; a threshold of -1 leaves a part out.

Only distinct fingerprints are searched. Fingerprints that meet under a
signature are linked by a spanning forest rather than by pairs, so a large
group of near copies costs no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scorestream.llm.arrow import add_text_columns
from scorestream.operators.graph import connected_components
from scorestream.sources.tables import read_table
from scorestream.workspace import reliable_checkpoint

BITS = 64
HASH_SEED = 42
#: Groups up to this size are compared pair by pair, larger ones through shared neighbours.
SMALL_GROUP = 32


def fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """SimHash of each text's word shingles as signed 64-bit integers.

    A-Z are lower-cased; words are runs without ASCII white space. A bit is 1
    if it is set in over half of the shingles' hashes. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    hashes, sizes = [], []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
        hashes.extend(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)))
        sizes.append(max(len(words) - shingle + 1, min(len(words), 1)))
    sizes = np.array(sizes)
    result = np.zeros(len(texts), np.int64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, BITS)
        starts = (np.cumsum(sizes) - sizes)[filled]
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        result[filled] = np.packbits(votes * 2 > sizes[filled, None], axis=1).view(np.int64).ravel()
    return result


def bit_statistics(distinct: DataFrame, fingerprint: str) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and in how many of them each two bits are set together."""
    names = [f"with_{bit}" for bit in range(BITS)]
    out = StructType([StructField(name, LongType()) for name in ("bit", "rows", *names)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, rows = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            together += (bits.T @ bits).astype(np.int64)
            rows += len(bits)
        columns = [np.arange(BITS), np.full(BITS, rows), *together.T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=out.names)

    sums = [F.sum(name).alias(name) for name in out.names[1:]]
    table = distinct.select(fingerprint).mapInArrow(count, out).groupBy("bit").agg(*sums).orderBy("bit").toPandas()
    if table.empty:
        return 0, np.zeros((BITS, BITS))
    return int(table.rows[0]), table[names].to_numpy()


def _bits(values: np.ndarray) -> np.ndarray:
    """One column per bit, lowest first."""
    return np.unpackbits(values.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS)


def group_bits(together: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Deal the bits into parts of similar size that hold correlated bits together."""
    share = together / max(rows, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs((share - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, groups = list(range(BITS)), []
    for part in range(parts, 0, -1):
        size = len(left) // part
        group = [max(left, key=lambda bit: related[bit, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda bit: related[bit, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(parts: list[list[int]], mean: np.ndarray, rows: int, radius: int) -> tuple[float, list[int]]:
    """Thresholds that add up to ``radius - len(parts) + 1`` at the least expected work per fingerprint.

    Work is the number of signatures to look up plus the expected number of
    fingerprints they meet, taking bits of a part as independent.
    """
    best = {0: (0.0, [])}
    for bits in parts:
        distance = np.array([1.0])
        for bit in bits:
            differs = 2 * mean[bit] * (1 - mean[bit])
            distance = np.convolve(distance, [1 - differs, differs])
        work = [0.0]
        for threshold in range(radius + 1):
            work.append(sum(comb(len(bits), k) for k in range(threshold + 1)) + rows * distance[: threshold + 1].sum())
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for threshold in range(-1, radius + 1):
                option = (cost + work[threshold + 1], [*chosen, threshold])
                step[total + threshold] = min(step.get(total + threshold, option), option)
        best = step
    return best[radius - len(parts) + 1]


def plan_search(together: np.ndarray, rows: int, radius: int) -> list[tuple[int, list[int]]]:
    """The cheapest split of the bits: each used part as ``(mask, masks to flip it by)``."""
    mean = np.diag(together) / max(rows, 1)
    options = []
    for count in range(1, radius + 3):
        parts = group_bits(together, rows, count)
        options.append((*allocate_thresholds(parts, mean, rows, radius), parts))
    _, thresholds, parts = min(options, key=lambda option: option[0])
    return [
        (sum(1 << bit for bit in bits), [sum(1 << b for b in flip) for k in range(t + 1) for flip in combinations(bits, k)])
        for bits, t in zip(parts, thresholds)
        if t >= 0
    ]


def link_group_members(group: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of a group within ``radius`` bits, as a spanning forest.

    Rows come sorted by group. Returns positions of members and of the first
    member each is connected to.
    """
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    root = np.arange(len(group))
    large = np.repeat(sizes > SMALL_GROUP, sizes)
    small = np.flatnonzero(~large)
    ones, others = [], []
    for apart in range(1, int(sizes[sizes <= SMALL_GROUP].max(initial=1))):
        one, other = small[:-apart], small[apart:]
        near = (group[one] == group[other]) & (np.bitwise_count(value[one] ^ value[other]) <= radius)
        ones.append(one[near])
        others.append(other[near])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        for one, other in _links_through_neighbours(value[start : start + size], radius):
            _connect(root, one + start, other + start)
    if ones:
        _connect(root, np.concatenate(ones), np.concatenate(others))
    members = np.flatnonzero(root != np.arange(len(root)))
    return members, root[members]


def _links_through_neighbours(value: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values within ``radius`` bits share a neighbour about half way between them.

    Each value is filed under all values up to half the radius away. The
    neighbourhood is gone through in slices, which bounds the memory used.
    """
    far, near = (radius + 1) // 2, radius // 2
    flips = [(k, sum(1 << b for b in bits)) for k in range(far + 1) for bits in combinations(range(BITS), k)]
    masks = np.array([mask for _, mask in flips], np.uint64)
    is_near = np.array([k <= near for k, _ in flips])
    slices = 1 + len(value) * len(masks) // (1 << 23)
    for number in range(slices):
        keys, owners, close = [], [], []
        for mask, within in zip(masks, is_near):
            key = value ^ mask
            own = np.flatnonzero((key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(slices) == number)
            keys.append(key[own])
            owners.append(own)
            close.append(np.full(len(own), within))
        key, owner, within = np.concatenate(keys), np.concatenate(owners), np.concatenate(close)
        order = np.lexsort((~within, key))
        key, owner, within = key[order], owner[order], within[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        count = np.diff(np.append(first, len(key)))
        head = np.repeat(first, count)
        # All members meet the first close one; without a close one, none of them is near enough.
        linked = within[head] & (owner != owner[head])
        yield owner[linked], owner[head[linked]]


def _connect(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Point each position at the smallest one it is connected to."""
    while True:
        least = np.minimum(root[one], root[other])
        before = root.copy()
        for side in (one, other):
            np.minimum.at(root, before[side], least)
            np.minimum.at(root, side, least)
        while not np.array_equal(root, root[root]):
            root[:] = root[root]
        if np.array_equal(root, before):
            return


def link_fingerprints(distinct: DataFrame, fingerprint: str, radius: int) -> DataFrame:
    """Links ``(one, other)`` that connect all distinct fingerprints within ``radius`` bits."""
    rows, together = bit_statistics(distinct, fingerprint)
    search = plan_search(together, rows, radius)
    pair = StructType([StructField("signature", LongType()), StructField("value", LongType())])
    link = StructType([StructField("one", LongType()), StructField("other", LongType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, (mask, flips) in enumerate(search):
                own = value & np.uint64(mask)
                for flip in flips:
                    # The part's number is mixed in, so that equal values of two parts stay apart.
                    signature = (own ^ np.uint64(flip)) * np.uint64(2 * number + 0x9E3779B97F4A7C15) + np.uint64(number)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signature.view(np.int64)), pa.array(value.view(np.int64))], names=pair.names
                    )

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, value in _whole_groups(batches):
            member, first = link_group_members(group, value, radius)
            columns = [pa.array(value[at].view(np.int64)) for at in (member, first)]
            yield pa.RecordBatch.from_arrays(columns, names=link.names)

    signed = distinct.select(fingerprint).mapInArrow(sign, pair)
    return signed.repartition("signature").sortWithinPartitions("signature", "value").mapInArrow(connect, link)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows sorted by group, handed on whenever a group is complete."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        value = value.view(np.uint64)
        cut = int(np.searchsorted(group, group[-1]))
        if cut or (held and held[-1][0][-1] != group[0]):
            parts = [*held, (group[:cut], value[:cut])]
            yield np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            held = []
        held.append((group[cut:], value[cut:]))
    if held:
        yield np.concatenate([p[0] for p in held]), np.concatenate([p[1] for p in held])


def near_duplicate_groups(
    docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint and group of every row: ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits, the document's own included. Null and empty
    texts have fingerprint 0 and are linked like any other; a row without an
    id takes part but never names a group, so a group of such rows alone has
    a null ``component_id``.
    """
    added = StructType([StructField("fingerprint", LongType())])
    marked = add_text_columns(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
        "text",
        added,
        lambda texts: [fingerprints(texts, shingle)],
    )
    marked = reliable_checkpoint(marked.drop("text"))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(link_fingerprints(distinct, "fingerprint", radius))
    joined = distinct.join(linked, distinct.fingerprint == linked.node, "left")
    joined = joined.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group stays, that with the smallest id.

    Of rows that repeat an id, the first in the order of their text stays. A
    row without an id can't be told from its group and stays.
    """
    groups = near_duplicate_groups(docs, shingle=3, radius=2)
    first = groups.where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").select(docs.columns)
    by_text = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    kept = kept.withColumn("_copy", F.row_number().over(by_text)).where("_copy = 1").select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))
