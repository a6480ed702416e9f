"""SentencePiece encoding and decoding by suffix-array matching.

The different words of a run of texts are laid end to end and indexed by a
suffix array. Every piece of the vocabulary is looked up in it by binary
search, which gives all places it occurs at: the edges of a lattice. Sorted by
position, they are relaxed in order of merit: the best edge that joins two
neighbouring symbols of a word does so, until no edge fits. That is the order
in which a BPE model merges, so the ids equal the model's own. Ordinary words
are relaxed side by side, one edge of each at a time; a long run without blanks
keeps its edges in a queue, so its time grows with its length and not faster.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from scorestream.llm.arrow import pieces
from scorestream.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
PIECE_BITS = 20
#: Text encoded at a time; looking up the whole vocabulary is worth it for many words at once.
STEP_BYTES = 2 << 20
#: Characters of new words indexed at a time. The index takes some 200 times as many bytes.
INDEXED_CHARACTERS = 1 << 19
#: Words with more characters than this are relaxed by a queue.
LONG_WORD = 200


class Vocabulary:
    """Pieces, merit and byte pieces of a SentencePiece BPE model."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
            raise ValueError("only models that keep the text as it is are supported")
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.byte_ids = np.array([names.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
        self.texts = [b""] * size
        for byte, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([byte])
        for i in plain:
            self.texts[i] = names[i].replace(SPACE, " ").encode()
        scores = np.array([model.get_score(i) for i in plain])
        self.ids = np.array(plain, np.int32)
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        keys = [names[i].encode() for i in plain]
        self.length = np.array([len(key) for key in keys])
        self.depth = -(-int(self.length.max()) // 8)
        padded = b"".join(key.ljust(self.depth * 8, b"\0") for key in keys)
        self.words = np.frombuffer(padded, ">u8").reshape(-1, self.depth).astype(np.uint64)
        joined = [names[i] for i in plain if len(names[i]) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in joined):
            raise ValueError("only models whose pieces end before a space are supported")
        # Cutting where no piece reaches across leaves fewer different words to encode: around control
        # characters that no longer piece holds, and between a letter and a mark that none has after a letter.
        alone = "".join(char for char in "\n\t\r" if not any(char in name for name in joined))
        marks = "".join(char for char in ",.;:!?" if not any(re.search(rf"[^\W\d_]\{char}", name) for name in joined))
        cuts = [f"[{alone}]"] if alone else []
        cuts += [rf"{SPACE}*[^\W\d_]+(?=[{marks}])"] if marks else []
        self.split = "|".join([*cuts, f"{SPACE}*[^{SPACE}{alone}]+", f"{SPACE}+"])


class Encoder:
    """Encodes texts with one vocabulary, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find_words = re.compile(vocabulary.split).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers; null and empty texts have none."""
        words = [self.find_words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        fresh = list(set().union(*words) - self.known.keys())
        if fresh:
            sizes = np.array([len(word) for word in fresh])
            cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // INDEXED_CHARACTERS)) + 1
            for first, after in zip([0, *cuts.tolist()], [*cuts.tolist(), len(fresh)]):
                self.known.update(zip(fresh[first:after], encode_words(fresh[first:after], self.vocabulary)))
        ids = self.known.__getitem__
        return [b"".join(map(ids, own)) for own in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        text = b"".join(map(self.vocabulary.texts.__getitem__, ids.tolist()))
        return text[1:].decode("utf-8", "replace")


def suffix_array(data: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order of their first ``8 * depth`` bytes, and those bytes as sorted columns.

    ``ends`` has the end of the word at each position; a suffix stops there.
    """
    padded = np.append(data, np.zeros(8 * depth + 8, np.uint8))
    packed = np.zeros(len(data) + 8 * depth, np.uint64)
    for offset in range(8):
        packed = packed << np.uint64(8) | padded[offset : offset + len(packed)]
    left = ends - np.arange(len(data))

    def column(at: np.ndarray, level: int) -> np.ndarray:
        result = np.zeros(len(at), np.uint64)
        rest = left[at] - 8 * level
        own = np.flatnonzero(rest > 0)
        cut = (np.uint64(8) * (np.uint64(8) - np.minimum(rest[own], 8).astype(np.uint64)))
        result[own] = packed[at[own] + 8 * level] >> cut << cut
        return result

    key = column(np.arange(len(data)), 0)
    order = np.argsort(key, kind="stable")
    columns = [key[order]]
    group = np.cumsum(np.append(0, columns[0][1:] != columns[0][:-1]))
    for level in range(1, depth):
        values = column(order, level)
        tied = np.zeros(group[-1] + 2, bool)
        tied[group[values > 0]] = True
        open_ = np.flatnonzero(tied[group])
        again = np.lexsort((values[open_], group[open_]))
        order[open_], values[open_] = order[open_[again]], values[open_[again]]
        columns.append(values)
        group = np.cumsum(np.append(0, (group[1:] != group[:-1]) | (values[1:] != values[:-1])))
    return order, columns


def _bisect(values: np.ndarray, low: np.ndarray, high: np.ndarray, target: np.ndarray, right: bool) -> np.ndarray:
    """Binary search of each target within its own sorted range."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        found = values[middle]
        below = found <= target[open_] if right else found < target[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def piece_occurrences(order: np.ndarray, columns: list[np.ndarray], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece occurs: ``(piece, position)`` for all of them."""
    low, high = np.zeros(len(vocabulary.ids), np.int64), np.full(len(vocabulary.ids), len(order))
    for level, column in enumerate(columns):
        bytes_here = np.clip(vocabulary.length - 8 * level, 0, 8)
        own = np.flatnonzero((bytes_here > 0) & (low < high))
        first = vocabulary.words[own, level]
        # A piece that ends here matches whatever follows it.
        free = np.uint64(8) * (np.uint64(8) - bytes_here[own].astype(np.uint64))
        last = np.where(free > 0, first | ((np.uint64(1) << free) - np.uint64(1)), first)
        start = _bisect(column, low[own], high[own], first, right=False)
        high[own] = _bisect(column, start, high[own], last, right=True)
        low[own] = start
    count = np.maximum(high - low, 0)
    piece = np.repeat(np.arange(len(count)), count)
    return piece, order[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]


def relax_by_queue(
    start: np.ndarray, end: np.ndarray, merits: np.ndarray, edge: np.ndarray, rank: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join the symbols of one word, best edge first, and return those that remain.

    ``merits`` has the rank of the edge over each symbol and the next, or -1;
    ``edge`` and ``rank`` hold the word's edges by position and length.
    """
    first, last, edges = start.tolist(), end.tolist(), memoryview(edge)
    count = len(first)
    before, after = list(range(-1, count - 1)), list(range(1, count + 1))
    # Rank, place and length share one integer: the best edge comes first, the leftmost of equals.
    queue = [
        merit << 48 | left << 16 | last[left + 1] - first[left] for left, merit in enumerate(merits.tolist()) if merit >= 0
    ]
    heapify(queue)
    while queue:
        best = heappop(queue)
        left = best >> 16 & 0xFFFFFFFF
        right = after[left]
        if last[left] < 0 or right == count or last[right] - first[left] != best & 0xFFFF:
            continue  # one of its symbols has joined another since
        last[left], last[right] = last[right], -1
        after[left] = after[right]
        if after[left] < count:
            before[after[left]] = left
        for a, b in ((before[left], left), (left, after[left])):
            if a < 0 or b == count:
                continue
            length = last[b] - first[a]
            wanted = first[a] * step + length
            if length < step and (at := bisect_left(edges, wanted)) < len(edges) and edges[at] == wanted:
                heappush(queue, int(rank[at]) << 48 | a << 16 | length)
    ends = np.array(last)
    return start[ends >= 0], ends[ends >= 0]


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of each word, as 32-bit integers."""
    encoded = [word.encode("utf-8", "surrogatepass") for word in words]
    sizes = np.array([len(word) for word in encoded])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    ends = np.repeat(np.cumsum(sizes), sizes)
    piece, position = piece_occurrences(*suffix_array(data, ends, vocabulary.depth), vocabulary)
    step = 8 * vocabulary.depth + 1
    # Position, length and piece share one integer, which sorts much faster than it can be ranked.
    edge = np.sort((position * step + vocabulary.length[piece]) << PIECE_BITS | piece)
    edge, piece = edge >> PIECE_BITS, edge & ((1 << PIECE_BITS) - 1)

    start = np.flatnonzero((data & 0xC0) != 0x80)  # each symbol begins as one character
    end = np.append(start[1:], len(data))
    word = np.repeat(np.arange(len(words)), sizes)[start]
    done: list[tuple[np.ndarray, np.ndarray]] = []
    worst = np.int64(1 << 62)

    def merit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the edge over two neighbours; ties go to the leftmost."""
        length = end[right] - start[left]
        wanted = start[left] * step + length
        at = np.minimum(np.searchsorted(edge, wanted), len(edge) - 1)
        fits = (word[left] == word[right]) & (length < step) & (edge[at] == wanted)
        return np.where(fits, vocabulary.rank[piece[at]] << 32 | left, worst)

    if len(edge):
        value = np.append(merit(np.arange(len(start) - 1), np.arange(1, len(start))), worst)
        symbols = np.bincount(word)
        if (symbols > LONG_WORD).any():
            borders = np.append(0, np.cumsum(symbols))
            for long_word in np.flatnonzero(symbols > LONG_WORD):
                own = slice(borders[long_word], borders[long_word + 1])
                low, high = np.searchsorted(edge, [start[own][0] * step, end[own][-1] * step])
                merits = np.where(value[own] == worst, -1, value[own] >> 32)
                done.append(relax_by_queue(start[own], end[own], merits, edge[low:high], vocabulary.rank[piece[low:high]], step))
            short = (symbols <= LONG_WORD)[word]
            start, end, word, value = start[short], end[short], word[short], value[short]
            fits = value != worst
            value[fits] = value[fits] >> 32 << 32 | np.flatnonzero(fits)
        while len(start):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(value, first)
            settled = np.repeat(best == worst, np.diff(np.append(first, len(start))))
            if settled.any():
                done.append((start[settled], end[settled]))
                keep = np.cumsum(~settled) - 1
                start, end, word, value = start[~settled], end[~settled], word[~settled], value[~settled]
                fits = value != worst
                value[fits] = value[fits] >> 32 << 32 | np.flatnonzero(fits)
                best = best[best != worst]
                best = best >> 32 << 32 | keep[best & 0xFFFFFFFF]
            if not len(start):
                break
            left = best & 0xFFFFFFFF
            end[left] = end[left + 1]
            stays = np.ones(len(start), bool)
            stays[left + 1] = False
            place = np.cumsum(stays) - 1
            start, end, word, value = start[stays], end[stays], word[stays], value[stays]
            fits = value != worst
            value[fits] = value[fits] >> 32 << 32 | np.flatnonzero(fits)
            merged = place[left]
            changed = np.zeros(len(start), bool)
            changed[merged] = changed[merged[merged > 0] - 1] = True
            touched = np.flatnonzero(changed)
            value[touched] = worst
            touched = touched[touched < len(start) - 1]
            value[touched] = merit(touched, touched + 1)
    else:
        done.append((start, end))
    start, end = (np.concatenate(parts) for parts in zip(*done))
    in_order = np.argsort(start, kind="stable")
    start, end = start[in_order], end[in_order]
    wanted = start * step + (end - start)
    at = np.minimum(np.searchsorted(edge, wanted), max(len(edge) - 1, 0))
    known = edge[at] == wanted if len(edge) else np.zeros(len(start), bool)
    # A character that is no piece is spelt in bytes.
    count = np.where(known, 1, end - start)
    owner = np.repeat(np.arange(len(start)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    ids = vocabulary.byte_ids[data[start[owner] + offset]]
    single = known[owner]
    if len(edge):
        ids[single] = vocabulary.ids[piece[at[owner[single]]]]
    of_word = np.searchsorted(start[owner], np.append(0, np.cumsum(sizes)))
    raw = ids.astype("<i4").tobytes()
    return [raw[4 * a : 4 * b] for a, b in zip(of_word[:-1].tolist(), of_word[1:].tolist())]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Append the ids of each text and, if asked for, the text decoded from them.

    Every row stays; a null or empty text has no ids and decodes to an empty
    one. Columns already named like the new ones are replaced.
    """
    added = [StructField(tokens, ArrayType(IntegerType(), False))]
    if decoded:
        added.append(StructField(decoded, StringType()))
    names = {field.name.lower() for field in added}
    kept = [field for field in docs.schema.fields if field.name.lower() not in names]
    out = StructType(kept + added)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for piece in pieces(batch, "text", STEP_BYTES):
                ids = encoder.encode(piece.column("text").to_pylist())
                offsets = np.append(0, np.cumsum([len(own) // 4 for own in ids])).astype(np.int32)
                flat = np.frombuffer(b"".join(ids), "<i4")
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                columns = [piece.column(field.name) for field in kept] + [lists]
                if decoded:
                    texts = [encoder.decode(flat[a:b]) for a, b in zip(offsets, offsets[1:])]
                    columns.append(pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    inputs = [field.name for field in kept]
    return docs.select(inputs if "text" in inputs else [*inputs, "text"]).mapInArrow(run, out)


def model_path(folder: str | None = None) -> str:
    """The model file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, Vocabulary(model_path()), decoded="decoded")
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


def add_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the token ids of their texts."""
    return encode_documents(docs, Vocabulary(model_path()))
