"""Find documents that hold benchmark passages, in any order, by greedy string tiling.

A run of ``MIN_MATCH`` words that a document shares with a benchmark item is a
seed. For every document and item with enough seeds, the longest common run of
unmarked words is marked as a tile, again and again, until no common run of
``MIN_MATCH`` words is left. The share of the item's words under tiles is its
coverage, which a passage keeps when its sentences are moved around.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from scorestream.llm.arrow import pieces
from scorestream.llm.rolling import Words, mix, prefix_sums, split_words, window
from scorestream.sources.tables import read_table

#: Shortest run of words that counts as copied.
MIN_MATCH = 5
#: Share of an item's words that a document has to hold.
MIN_COVERAGE = 0.5
#: ASCII that separates words besides white space, so that punctuation doesn't matter.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
#: Benchmark text that is broadcast at a time.
BLOCK_BYTES = 8 << 20


def comparable_words(texts: list[str | None]) -> Words:
    """Words of each text in lower case, without ASCII punctuation."""
    return split_words([(text or "").lower().encode("utf-8", "surrogatepass") for text in texts], PUNCTUATION)


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Tiles ``(start in item, start in document, length)`` of two rows of word hashes.

    The search length starts at the whole item and halves whenever no common
    run of unmarked words is that long; ties go to the earliest run.
    """
    tiles: list[tuple[int, int, int]] = []
    free_item, free_document = np.ones(len(item), bool), np.ones(len(document), bool)
    length = min(len(item), len(document))
    while length >= min_match:
        runs = _common_runs(item, document, free_item, free_document, length)
        for size, at_item, at_document in runs:
            here, there = slice(at_item, at_item + size), slice(at_document, at_document + size)
            if free_item[here].all() and free_document[there].all():
                free_item[here] = free_document[there] = False
                tiles.append((at_item, at_document, size))
                continue
            # A longer tile has taken a part of this run; the rest is found again at its own length.
        if length == min_match and not runs:
            break
        if not runs:
            length = max(min_match, length // 2)
        elif not (free_item.any() and free_document.any()):
            break
    return tiles


def _common_runs(
    item: np.ndarray, document: np.ndarray, free_item: np.ndarray, free_document: np.ndarray, length: int
) -> list[tuple[int, int, int]]:
    """Maximal common runs of at least ``length`` unmarked words, longest first."""
    codes, places = [], []
    for words, free in ((item, free_item), (document, free_document)):
        taken = np.append(0, np.cumsum(~free))
        at = np.arange(len(words) - length + 1)
        at = at[taken[at + length] == taken[at]]
        codes.append(window(prefix_sums(words), at, at + length))
        places.append(at)
    by_code: dict[int, list[int]] = {}
    for code, at in zip(codes[0].tolist(), places[0].tolist()):
        by_code.setdefault(code, []).append(at)
    found, reached = [], {}
    for code, at_document in zip(codes[1].tolist(), places[1].tolist()):
        for at_item in by_code.get(code, ()):
            diagonal = at_document - at_item
            if reached.get(diagonal, -1) > at_document:
                continue
            size = length
            while (
                at_item + size < len(item)
                and at_document + size < len(document)
                and free_item[at_item + size]
                and free_document[at_document + size]
                and item[at_item + size] == document[at_document + size]
            ):
                size += 1
            reached[diagonal] = at_document + size - length + 1
            found.append((size, at_item, at_document))
    return sorted(found, key=lambda run: (-run[0], run[1], run[2]))


@dataclass
class SeedIndex:
    """Every run of ``MIN_MATCH`` words of a block of benchmark items."""

    ids: list
    codes: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> SeedIndex:
        words = comparable_words(texts)
        at, seeds = words.windows(MIN_MATCH)
        order = np.argsort(seeds, kind="stable")
        item = words.text[at]
        known = np.zeros(1 << 24, bool)
        known[seeds >> np.uint64(40)] = True
        codes = [words.code[words.of(i)] for i in range(len(ids))]
        return cls(ids, codes, seeds[order], item[order], (at - words.first[item])[order], known)

    def matches(self, texts: list[str | None], min_coverage: float) -> Iterator[tuple[int, object, float, int]]:
        """``(text, item id, coverage, tiles)`` for all items that a text holds to ``min_coverage``."""
        words = comparable_words(texts)
        at, codes = words.windows(MIN_MATCH)
        likely = np.flatnonzero(self.known[codes >> np.uint64(40)])
        at, codes = at[likely], codes[likely]
        first, last = np.searchsorted(self.seeds, codes), np.searchsorted(self.seeds, codes, "right")
        hits = last - first
        hit = np.repeat(np.arange(len(at)), hits)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(first, hits)
        text, item, place, word = words.text[at[hit]], self.item[entry], self.place[entry], at[hit]
        order = np.lexsort((word, item, text))
        text, item, place, word = text[order], item[order], place[order], word[order]
        cuts = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))) if len(text) else []
        for start, end in zip(cuts, [*cuts[1:], len(text)]):
            target = self.codes[item[start]]
            held = np.zeros(len(target), bool)
            for offset in range(MIN_MATCH):
                held[place[start:end] + offset] = True
            if held.sum() < min_coverage * len(target):
                continue
            near = self._around(words, word[start:end])
            tiles = greedy_tiles(target, near)
            coverage = sum(size for _, _, size in tiles) / len(target)
            if coverage >= min_coverage:
                yield int(text[start]), self.ids[item[start]], coverage, len(tiles)

    @staticmethod
    def _around(words: Words, seeds: np.ndarray) -> np.ndarray:
        """The document's words under seeds, with a word that matches nothing between separate stretches."""
        under = np.unique((seeds[:, None] + np.arange(MIN_MATCH)).ravel())
        gaps = np.flatnonzero(np.diff(under) > 1) + 1
        return np.insert(words.code[under], gaps, mix(gaps.astype(np.uint64)))


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[SeedIndex]:
    """The benchmark in blocks of about ``block_bytes``, which bounds what is broadcast at once.

    Null texts and texts shorter than a seed match nothing.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number) if blocks > 1 else items
        rows = part.orderBy("item_id", "text").collect()
        if rows:
            yield SeedIndex.of([row.item_id for row in rows], [row.text for row in rows])


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item: ``(doc_id, item_id, coverage, tiles)``.

    ``benchmark`` has ``item_id`` and ``text``. One row comes back for each
    document row and item held to ``min_coverage``; empty inputs give none.
    """
    out = StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            StructField("item_id", benchmark.schema["item_id"].dataType),
            StructField("coverage", DoubleType()),
            StructField("tiles", IntegerType()),
        ]
    )
    docs = docs.select("doc_id", "text")
    found = None
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_schema

            for batch in batches:
                for piece in pieces(batch, "text"):
                    rows = list(shared.value.matches(piece.column("text").to_pylist(), min_coverage))
                    texts, items, coverage, tiles = zip(*rows) if rows else ((), (), (), ())
                    ids = piece.column("doc_id").take(pa.array(texts, pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array(v, f.type) for v, f in zip((items, coverage, tiles), list(to_arrow_schema(out))[1:]))],
                        names=out.names,
                    )

        part = docs.mapInArrow(search, out)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], out)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, with their own columns."""
    for block in benchmark_blocks(read_table(spark, data_dir, "benchmark")):
        shared = spark.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, "text"):
                    clean = np.ones(piece.num_rows, bool)
                    for row, *_ in shared.value.matches(piece.column("text").to_pylist(), MIN_COVERAGE):
                        clean[row] = False
                    yield piece.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
