"""Remove passages that an earlier document already holds, found by fixed-block anchors.

Each document is cut into blocks of half a passage's length. Any repeated
passage covers a whole block of the earlier document, so probing the blocks
with every rolling window of all documents finds an anchor inside each repeat.
Anchors are then extended: the passages around them are looked up with the
smallest document they start in, and overlapping ones join to maximal repeats.

Documents are dealt into chunks, hash values into buckets. A chunk sends each
bucket the different values it has, sorted and packed, and gets back what it
needs to know about them. A passage that a third of all documents share is
therefore sent once by each chunk, and no pairs of documents are ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from scorestream.llm.arrow import pieces
from scorestream.llm.rolling import Words, split_words
from scorestream.sources.tables import read_table

#: Text of a chunk, which one task holds at a time.
CHUNK_BYTES = 16 << 20
ANCHOR_BITS, PASSAGE_BITS = 46, 62
ANCHORED, REPEATED = np.uint64(1), np.uint64(2)
NO_ID = np.iinfo(np.int64).max

PACKET = StructType(
    [StructField("bucket", IntegerType()), StructField("chunk", IntegerType())]
    + [StructField("codes", BinaryType()), StructField("ids", BinaryType())]
)


def pack(values: np.ndarray) -> bytes:
    """Integers as differences, one byte of all of them after the other.

    Sorted hash values differ in their low bytes only, so that the rest
    compresses to almost nothing.
    """
    steps = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    """The integers that ``pack`` took."""
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def packets(chunk: int, codes: np.ndarray, bits: int, flags: int, buckets: int, ids: np.ndarray | None = None) -> pa.Table:
    """One row for each bucket that sorted ``codes`` of ``bits`` bits, above ``flags`` more, fall into."""
    edges = [-(-(i << bits) // buckets) << flags for i in range(1, buckets)]
    cuts = [0, *np.searchsorted(codes, np.array(edges, np.uint64)).tolist(), len(codes)]
    filled = [i for i in range(buckets) if cuts[i] < cuts[i + 1]]
    slices = [slice(cuts[i], cuts[i + 1]) for i in filled]
    packed_ids = [None if ids is None else pack(ids[s]) for s in slices]
    return _packet_table(filled, [chunk] * len(filled), [pack(codes[s]) for s in slices], packed_ids)


def _packet_table(buckets: list, chunks: list, codes: list, ids: list) -> pa.Table:
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(v, t) for v, t in zip((buckets, chunks, codes, ids), types)], names=PACKET.names)


def members(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` are among the sorted ones."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


def _steps(docs: pa.Table):
    """A chunk's documents, a bounded run at a time: ids, texts and words."""
    for batch in docs.combine_chunks().to_batches():
        for piece in pieces(batch, "text"):
            texts = [(text or "").encode("utf-8", "surrogatepass") for text in piece.column("text").to_pylist()]
            yield piece, piece.column("doc_id").fill_null(NO_ID).to_numpy(), texts, split_words(texts)


def _anchor_codes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray]:
    at, codes = words.windows(block)
    return at, codes >> np.uint64(64 - ANCHOR_BITS)


def _passages(words: Words, anchors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Passages around anchors: where each begins, and its code."""
    at, codes = _anchor_codes(words, width // 2)
    hits = np.zeros(len(words.code) + 1, np.int64)
    hits[at[members(anchors, codes)] + 1] = 1
    hits = np.cumsum(hits)
    at, codes = words.windows(width)
    near = hits[at + width - width // 2 + 1] > hits[at]
    return at[near], codes[near] >> np.uint64(64 - PASSAGE_BITS)


def drop_repeated_passages(docs: DataFrame, width: int = 50, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Texts without the passages that a document with a smaller id also holds.

    A passage is any ``width`` consecutive words; words are runs without ASCII
    white space. All passages are judged on the input. Returns ``(doc_id, text,
    n_words, n_removed)`` for each row, the text being the kept words joined
    by one space; null texts have no words. ``doc_id`` is an integer. Rows that
    share an id leave each other alone; a row without an id counts as last.

    ``chunk_bytes`` is the text that a task works on; what buckets hold grows
    with the number of chunks only.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // chunk_bytes + 1
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunked = ids.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))

    def send_anchors(docs: pa.Table) -> pa.Table:
        found = []
        for _, _, _, words in _steps(docs):
            at, codes = _anchor_codes(words, width // 2)
            anchored = (at - words.first[words.text[at]]) % (width // 2) == 0
            found.append(codes << np.uint64(2) | anchored.astype(np.uint64))
        codes, flags, counts = _merge(np.concatenate(found))
        flags |= np.where(counts > 1, REPEATED, np.uint64(0))
        return packets(docs["chunk"][0].as_py(), codes << np.uint64(2) | flags, ANCHOR_BITS, 2, parts)

    def match_anchors(sent: pa.Table) -> pa.Table:
        own = [unpack(packed) for packed in sent["codes"].to_pylist()]
        codes, flags, counts = _merge(np.concatenate(own))
        shared = codes[(flags & ANCHORED > 0) & ((counts > 1) | (flags & REPEATED > 0))]
        answers = [codes[members(shared, codes)] for codes in (packet >> np.uint64(2) for packet in own)]
        return _packet_table(sent["bucket"].to_pylist(), sent["chunk"].to_pylist(), [pack(a) for a in answers], [None] * len(own))

    def send_passages(docs: pa.Table, answers: pa.Table) -> pa.Table:
        anchors, _ = _received(answers)
        found = [np.empty((2, 0), np.int64)]
        for _, ids, _, words in _steps(docs):
            at, codes = _passages(words, anchors, width)
            found.append(np.stack([codes.view(np.int64), ids[words.text[at]]]))
        codes, ids = _least_ids(*np.concatenate(found, axis=1))
        chunk = (docs if docs.num_rows else answers)["chunk"][0].as_py()
        return packets(chunk, codes.view(np.uint64), PASSAGE_BITS, 0, parts, ids)

    def match_passages(sent: pa.Table) -> pa.Table:
        own = [(unpack(c).view(np.int64), unpack(i, np.int64)) for c, i in zip(sent["codes"].to_pylist(), sent["ids"].to_pylist())]
        codes, least = _least_ids(*(np.concatenate(side) for side in zip(*own)))
        answers = []
        for own_codes, own_ids in own:
            first = least[np.searchsorted(codes, own_codes)]
            earlier = first < own_ids
            answers.append((pack(own_codes[earlier].view(np.uint64)), pack(first[earlier])))
        return _packet_table(sent["bucket"].to_pylist(), sent["chunk"].to_pylist(), *map(list, zip(*answers)))

    out = StructType(
        [StructField("doc_id", LongType()), StructField("text", StringType())]
        + [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    )

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        anchors, (earlier, earlier_ids) = _received(answers)
        steps = []
        for piece, ids, texts, words in _steps(docs):
            at, codes = _passages(words, anchors, width)
            steps.append((piece, ids, texts, words, at, codes.view(np.int64)))
        # Earlier holders are the chunk's own documents or those that other chunks have told of.
        codes = np.concatenate([earlier, *(step[5] for step in steps)])
        holders = np.concatenate([earlier_ids, *(ids[words.text[at]] for _, ids, _, words, at, _ in steps)])
        codes, least = _least_ids(codes, holders)
        done = []
        for piece, ids, texts, words, at, own in steps:
            later = at[least[np.searchsorted(codes, own)] < ids[words.text[at]]] if len(own) else at
            edges = np.zeros(len(words.code) + 1, np.int64)
            np.add.at(edges, later, 1)
            np.add.at(edges, later + width, -1)
            gone = np.cumsum(edges)[:-1] > 0
            removed = np.append(0, np.cumsum(gone))[words.first]
            removed = np.diff(removed)
            kept = []
            for number, text in enumerate(texts):
                own_words = text.split()
                if removed[number]:
                    own_words = [word for word, drop in zip(own_words, gone[words.of(number)].tolist()) if not drop]
                kept.append(b" ".join(own_words))
            columns = [piece.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)), pa.array(removed)]
            done.append(pa.table(columns, names=out.names))
        return pa.concat_tables(done) if done else pa.table([pa.array([], f.type) for f in _arrow(out)], names=out.names)

    def exchange(sent: DataFrame, match) -> DataFrame:
        return sent.groupBy("bucket").applyInArrow(match, PACKET)

    by_chunk = chunked.groupBy("chunk")
    anchors = exchange(by_chunk.applyInArrow(send_anchors, PACKET), match_anchors)
    passages = exchange(by_chunk.cogroup(anchors.groupBy("chunk")).applyInArrow(send_passages, PACKET), match_passages)
    return by_chunk.cogroup(anchors.union(passages).groupBy("chunk")).applyInArrow(remove, out)


def _arrow(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _merge(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different codes of ``code << 2 | flags``, the flags any of their rows has, and their numbers of rows."""
    values = np.sort(values)
    codes = values >> np.uint64(2)
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.empty(0, np.int64)
    flags = np.bitwise_or.reduceat(values & np.uint64(3), first) if len(first) else np.empty(0, np.uint64)
    return codes[first], flags, np.diff(np.append(first, len(codes)))


def _least_ids(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in order, each with the smallest id it comes with."""
    order = np.lexsort((ids, codes))
    codes, ids = codes[order], ids[order]
    first = np.append(True, codes[1:] != codes[:-1]) if len(codes) else np.empty(0, bool)
    return codes[first], ids[first]


def _received(answers: pa.Table) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Anchors, and passages with their ids, that buckets have sent to a chunk."""
    rows = list(zip(answers["bucket"].to_pylist(), answers["codes"].to_pylist(), answers["ids"].to_pylist()))
    anchors = [unpack(codes) for _, codes, ids in sorted(rows, key=lambda row: row[0]) if ids is None]
    passages = [(unpack(codes).view(np.int64), unpack(ids, np.int64)) for _, codes, ids in rows if ids is not None]
    none = np.empty(0, np.int64)
    joined = tuple(np.concatenate([none, *side]) for side in zip(*passages)) if passages else (none, none)
    return np.concatenate([np.empty(0, np.uint64), *anchors]), joined


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word passages of earlier ones, as counts and a digest."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    return kept.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), F.col("text").alias("kept_text"))
