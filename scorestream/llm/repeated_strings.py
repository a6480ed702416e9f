"""Remove byte strings that occur more than once, found by suffix sorting.

Two equal strings share their smallest seed (by hash), so documents are cut
into segments of neighbouring strings with one seed, and only segments with
equal seeds can repeat each other. Segments that are equal as a whole are
counted. The others are sorted together, a bucket of seeds at a time, by
column-wise construction: each round puts one more symbol in front of every
text and updates the collection's sorted suffixes and their common prefixes.

A symbol is a block of bytes. Each text takes part once for every offset its
blocks can start at, so that every byte begins a suffix, while the number of
rounds is that of blocks instead of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from scorestream.llm.arrow import pieces
from scorestream.llm.rolling import _byte_values, prefix_sums, window
from scorestream.sources.tables import read_table
from scorestream.workspace import new_run_dir

#: Text of a chunk, which one task holds at a time.
CHUNK_BYTES = 16 << 20
#: Bytes of a seed and of a symbol, as parts of a repeated string.
SEED_SHARE, SYMBOLS = 4, 4
#: Strings whose seeds are compared at once.
TILE = 1 << 20

SEGMENT = StructType(
    [StructField("row", LongType()), StructField("start", LongType()), StructField("strings", IntegerType())]
    + [StructField("seed", LongType()), StructField("digest", LongType())]
)


def smallest_seeds(seeds: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` neighbouring seeds, the first of equal ones."""
    key = seeds >> np.uint64(22) << np.uint64(22) | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        key = np.minimum(key[:-step], key[step:])
        covered += step
    return (key & np.uint64((1 << 22) - 1)).astype(np.int64)


def cut_segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of ``length``-byte strings with one smallest seed.

    Returns for each its text, where it starts there, how many strings begin
    in it, its seed's hash and a hash of all its bytes.
    """
    size = length // SEED_SHARE
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    found = []
    for tile in range(0, max(len(buffer) - length + 1, 0), TILE):
        data = buffer[tile : tile + TILE + length - 1]
        sums = prefix_sums(_byte_values(2)[data])
        at = np.arange(len(data) - size + 1)
        seeds = window(sums, at, at + size)
        smallest = smallest_seeds(seeds, length - size + 1)
        begin = np.arange(len(smallest))
        text = np.searchsorted(ends, begin + tile, "right")
        inside = begin + tile + length <= ends[text]
        new = inside & np.append(True, (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]))
        first = np.flatnonzero(new)
        if not len(first):
            continue
        strings = np.add.reduceat(inside.astype(np.int64), first)
        digest = window(sums, first, first + strings + length - 1)
        start = first + tile - np.append(0, ends)[text[first]]
        found.append((text[first], start, strings, seeds[smallest[first]].view(np.int64), digest.view(np.int64)))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(column) for column in zip(*found))


def longest_common_prefixes(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each symbol, how many from there on another suffix of the collection starts with too.

    ``symbols`` has the texts of the collection end to end, ``sizes`` their
    numbers of symbols. Suffixes are kept sorted; round by round, each text's
    next symbol from the right goes in front of the suffix it had so far. Its
    place follows from the symbol and from where that suffix lies, the common
    prefixes with its neighbours from those of the suffixes behind them.
    """
    last = np.cumsum(sizes)
    count = len(sizes)
    # The sorted suffixes, at first the empty one of each text: first symbol, where the rest
    # of the suffix lies, symbols shared with the suffix before, and where it stands.
    symbol = np.zeros(count, np.uint64)
    rest = np.full(count, -1, np.int64)
    shared = np.zeros(count, np.int16)
    stands = np.full(count, -1, np.int64)
    place = np.arange(count)
    symbols = symbols | np.uint64(1)
    for number in range(1, int(sizes.max(initial=0)) + 1):
        texts = np.flatnonzero(sizes >= number)
        front, behind = symbols[last[texts] - number], place[texts]
        order = np.lexsort((behind, front))
        texts, front, behind = texts[order], front[order], behind[order]
        before = _search_within(rest, np.searchsorted(symbol, front), np.searchsorted(symbol, front, "right"), behind)
        added = before + np.arange(len(texts))
        is_old = np.ones(len(symbol) + len(texts), bool)
        is_old[added] = False
        moved = np.flatnonzero(is_old)

        def merged(old: np.ndarray, new: np.ndarray | int) -> np.ndarray:
            result = np.empty(len(is_old), old.dtype)
            result[moved], result[added] = old, new
            return result

        symbol, rest, stands = merged(symbol, front), merged(rest, behind), merged(stands, last[texts] - number)
        touched = np.zeros(len(is_old) + 1, bool)
        touched[added] = touched[added + 1] = True
        touched = np.flatnonzero(touched[1:-1]) + 1
        alike = touched[symbol[touched] == symbol[touched - 1]]
        alike = alike[symbol[alike] > 0]
        before_shared, shared = shared, merged(shared, 0)
        shared[touched] = 0
        shared[alike] = 1 + _range_minima(before_shared, rest[alike - 1] + 1, rest[alike] + 1)
        rest = np.where(rest >= 0, moved[rest], -1)
        place[texts] = added
    most = np.maximum(shared, np.append(shared[1:], 0))
    result = np.zeros(len(symbols), np.int16)
    result[stands[stands >= 0]] = most[stands >= 0]
    return result


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest value of each range ``low:high``, from minima over powers of two."""
    result = np.empty(len(low), values.dtype)
    power = np.frexp(high - low)[1] - 1
    for level in range(int(power.max(initial=-1)) + 1):
        if level:
            step = 1 << (level - 1)
            values = np.minimum(values[:-step], values[step:])
        own = np.flatnonzero(power == level)
        result[own] = np.minimum(values[low[own]], values[high[own] - (1 << level)])
    return result


def _search_within(values: np.ndarray, low: np.ndarray, high: np.ndarray, target: np.ndarray) -> np.ndarray:
    """First place in each sorted range ``low:high`` whose value isn't below the target."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        below = values[middle] < target[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def repeated_starts(contents: list[bytes], length: int) -> list[np.ndarray]:
    """Where a ``length``-byte string starts in each content that starts elsewhere in them, too."""
    size = length // SYMBOLS
    lengths = np.array([len(content) for content in contents])
    begins = np.cumsum(lengths) - lengths
    sums = prefix_sums(_byte_values(3)[np.frombuffer(b"".join(contents), np.uint8)])
    # One text for each content and offset that its blocks can start at.
    owner = np.repeat(np.arange(len(contents)), size)
    offset = np.tile(np.arange(size), len(contents))
    sizes = (lengths[owner] - offset) // size
    # From the other offsets on, no whole string is left.
    owner, offset, sizes = (column[sizes >= SYMBOLS] for column in (owner, offset, sizes))
    text = np.repeat(np.arange(len(sizes)), sizes)
    number = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = begins[owner[text]] + offset[text] + number * size
    common = longest_common_prefixes(window(sums, at, at + size), sizes)
    found = np.sort(at[common >= SYMBOLS])
    cuts = np.searchsorted(found, np.append(begins, lengths.sum()))
    return [found[a:b] - begin for a, b, begin in zip(cuts, cuts[1:], begins)]


def drop_repeated_strings(docs: DataFrame, length: int = 400, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Texts as UTF-8 without any ``length``-byte string that also starts elsewhere.

    Matches don't cross documents but may lie in one; all strings are judged
    on the input, the first occurrence too. Returns ``(doc_id, kept, n_bytes,
    n_removed, n_spans)`` for each row, where ``kept`` is binary, as a cut can
    fall inside a character. Null texts are empty; repeated rows repeat each
    other. ``length`` has to be a multiple of 20.

    ``chunk_bytes`` is the text that a task works on.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // chunk_bytes + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = [text.encode("utf-8", "surrogatepass") for text in piece.column("text").to_pylist()]
                text, start, strings, seed, digest = cut_segments(texts, length)
                columns = [piece.column("row").take(pa.array(text)), pa.array(start), pa.array(strings, pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(seed), pa.array(digest)], names=SEGMENT.names)

    folder = new_run_dir(spark, "segments")
    rows.select("row", "text").mapInArrow(cut, SEGMENT).write.option("compression", "zstd").parquet(folder)
    segments = spark.read.schema(SEGMENT).parquet(folder)

    one = F.struct("row", "start", "strings")
    contents = segments.groupBy("seed", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(one).alias("first"))
    single = F.sum(F.when(F.col("copies") == 1, 1).otherwise(0))
    unclear = contents.groupBy("seed").agg(F.count(F.lit(1)).alias("different"), single.alias("single"))
    unclear = unclear.where("different > 1 and single > 0").select("seed")
    chunk = F.pmod("row", F.lit(parts)).cast("int").alias("chunk")
    wanted = contents.join(unclear, "seed").select("seed", "digest", "copies", "first.*").select("*", chunk)

    by_chunk = rows.select("doc_id", "text", "row", chunk).groupBy("chunk")
    content = StructType(
        [StructField("bucket", IntegerType()), StructField("seed", LongType()), StructField("digest", LongType())]
        + [StructField("copies", LongType()), StructField("content", BinaryType())]
    )
    mark = StructType([StructField("seed", LongType()), StructField("digest", LongType()), StructField("repeated", BinaryType())])

    def fetch(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        texts = docs["text"].combine_chunks()
        at = {row: number for number, row in enumerate(docs["row"].to_pylist())}
        wanted = wanted.sort_by("row")
        found, row, text = [], None, b""
        for own, start, strings in zip(*(wanted[name].to_pylist() for name in ("row", "start", "strings"))):
            if own != row:
                row, text = own, texts[at[own]].as_py().encode("utf-8", "surrogatepass")
            found.append(text[start : start + strings + length - 1])
        bucket = pa.array(wanted["seed"].to_numpy() % (4 * parts), pa.int32())
        columns = [bucket, *(wanted[name] for name in ("seed", "digest", "copies")), pa.array(found, pa.binary())]
        return pa.table(columns, names=content.names)

    def match(contents: pa.Table) -> pa.Table:
        starts = repeated_starts(contents["content"].to_pylist(), length)
        found = [i for i, (own, copies) in enumerate(zip(starts, contents["copies"].to_pylist())) if len(own) and copies == 1]
        chosen = contents.take(pa.array(found, pa.int64()))
        packed = pa.array([starts[i].astype("<i4").tobytes() for i in found], pa.binary())
        return pa.table([chosen["seed"], chosen["digest"], packed], names=mark.names)

    matched = by_chunk.cogroup(wanted.groupBy("chunk")).applyInArrow(fetch, content).groupBy("bucket").applyInArrow(match, mark)
    repeated = contents.where("copies > 1").select("seed", "digest", F.lit(None).cast("binary").alias("repeated"))
    marked = segments.join(repeated.unionByName(matched), ["seed", "digest"]).select("row", "start", "strings", "repeated", chunk)

    out = StructType(
        [StructField("doc_id", docs.schema["doc_id"].dataType), StructField("kept", BinaryType())]
        + [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    )

    def remove(docs: pa.Table, marked: pa.Table) -> pa.Table:
        marked = marked.sort_by("row")
        marks = [marked[name].to_pylist() for name in ("start", "strings", "repeated")]
        owners = marked["row"].to_numpy()
        kept, facts = [], []
        for row, text in zip(docs["row"].to_pylist(), docs["text"].to_pylist()):
            text = text.encode("utf-8", "surrogatepass")
            low, high = np.searchsorted(owners, [row, row + 1]) if row < np.iinfo(np.int64).max else (len(owners), len(owners))
            if low == high:
                kept.append(text)
                facts.append((len(text), 0, 0))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            for start, strings, repeated in zip(*(column[low:high] for column in marks)):
                if repeated is None:
                    edges[start] += 1
                    edges[start + strings + length - 1] -= 1
                else:
                    own = start + np.frombuffer(repeated, "<i4")
                    np.add.at(edges, own, 1)
                    np.add.at(edges, own + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            facts.append((len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
        numbers = [pa.array(column, pa.int64()) for column in (zip(*facts) if facts else ((), (), ()))]
        return pa.table([docs["doc_id"], pa.array(kept, pa.binary()), *numbers], names=out.names)

    return by_chunk.cogroup(marked.groupBy("chunk")).applyInArrow(remove, out)


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated 400-byte strings: counts, a digest of the remaining bytes and their text.

    Where a removed string began or ended within a character, the text has U+FFFD instead of the rest of it.
    """
    kept = drop_repeated_strings(read_table(spark, data_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return kept.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("kept_text")
    )
