"""Passages, strings and near duplicates against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash

from scorestream.llm.repeated_passages import drop_repeated_passages
from scorestream.llm.repeated_strings import drop_repeated_strings, repeated_starts
from scorestream.llm.simhash_groups import fingerprints, link_group_members, near_duplicate_groups

LAST = float("inf")


def _covered(size: int, starts: list[int], width: int) -> list[bool]:
    gone = [False] * size
    for start in starts:
        gone[start : start + width] = [True] * width
    return gone


def test_passages_of_earlier_documents_go(docs, no_docs, texts):
    first: dict[tuple, float] = {}
    split = [(LAST if i is None else i, (text or "").encode().split()) for i, text in texts]
    for own, words in split:
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            first[window] = min(first.get(window, LAST), own)
    wanted = []
    for own, words in split:
        gone = _covered(len(words), [a for a in range(len(words) - 49) if first[tuple(words[a : a + 50])] < own], 50)
        kept = b" ".join(word for word, drop in zip(words, gone) if not drop).decode()
        wanted.append((own, kept, len(words), sum(gone)))
    # Small chunks, so that passages are exchanged between several.
    for chunk_bytes in (2000, 1 << 20):
        rows = drop_repeated_passages(docs, chunk_bytes=chunk_bytes).collect()
        got = [(LAST if r.doc_id is None else r.doc_id, r.text, r.n_words, r.n_removed) for r in rows]
        assert sorted(got) == sorted(wanted)
    assert drop_repeated_passages(no_docs).count() == 0


def test_repeated_strings_go(docs, no_docs, texts):
    encoded = [(-1 if i is None else i, (text or "").encode()) for i, text in texts]
    count = Counter(text[a : a + 400] for _, text in encoded for a in range(len(text) - 399))
    wanted = []
    for own, text in encoded:
        gone = _covered(len(text), [a for a in range(len(text) - 399) if count[text[a : a + 400]] > 1], 400)
        spans = sum(drop and not before for drop, before in zip(gone, [False, *gone]))
        kept = bytes(byte for byte, drop in zip(text, gone) if not drop)
        wanted.append((own, kept, len(text), sum(gone), spans))
    rows = drop_repeated_strings(docs, chunk_bytes=3000).collect()
    got = [(-1 if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows]
    assert sorted(got) == sorted(wanted)
    assert drop_repeated_strings(no_docs).count() == 0


def test_suffix_sorting_finds_all_repeats():
    pick = random.Random(5)
    for _ in range(200):
        contents = [bytes(pick.choice(b"ab") for _ in range(pick.randrange(70))) for _ in range(pick.randrange(1, 8))]
        count = Counter(c[a : a + 20] for c in contents for a in range(len(c) - 19))
        for content, starts in zip(contents, repeated_starts(contents, 20)):
            assert starts.tolist() == [a for a in range(len(content) - 19) if count[content[a : a + 20]] > 1]


def _simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(values: list[int], radius: int) -> list[int]:
    root = list(range(len(values)))
    for _ in values:
        for i, one in enumerate(values):
            root[i] = min(root[j] for j, other in enumerate(values) if (one ^ other).bit_count() <= radius)
    return root


def test_near_duplicate_groups(docs, no_docs, texts):
    values = [_simhash(text) for _, text in texts]
    assert fingerprints([text for _, text in texts], 3).view(np.uint64).tolist() == values
    root = _groups(values, 2)
    least: dict[int, int] = {}
    for (own, _), group in zip(texts, root):
        if own is not None:
            least[group] = min(least.get(group, own), own)
    wanted = Counter((own, value, least.get(group)) for (own, _), value, group in zip(texts, values, root))
    rows = near_duplicate_groups(docs, shingle=3, radius=2).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in rows) == wanted
    assert near_duplicate_groups(no_docs, shingle=3, radius=2).count() == 0


def test_large_groups_are_linked_like_small_ones():
    random_values = np.random.default_rng(3)
    for radius in (1, 2, 3):
        value = np.unique(np.uint64(1) << random_values.integers(0, 64, (90, 3), dtype=np.uint64)).astype(np.uint64)
        value = np.unique(np.bitwise_or.reduce(random_values.choice(value, (90, 4)), axis=1))
        member, first = link_group_members(np.zeros(len(value), np.int64), value, radius)
        got = np.arange(len(value))
        got[member] = first
        assert got.tolist() == _groups(value.tolist(), radius)
