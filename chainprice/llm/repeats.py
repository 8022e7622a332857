"""Removal of long byte strings that an earlier document holds too.

Comparing all suffixes of a corpus would move many times its size. Two strings
of LENGTH bytes are equal only if they hold the same anchor at the same place:
the GRAM bytes with the smallest hash in them. There is about one anchor for each
13 bytes, and documents ask about them in three steps, each for what the one before
left open:

1. How many chunks of documents hold the anchor? Those with several surroundings
   count twice. Most anchors occur once.
2. How many chunks hold it in the same surroundings, that is all bytes that a string with
   this anchor can reach? Where an earlier document does, all strings around it
   repeat. Where all holders have the same, the first of them keeps its strings.
3. Where surroundings differ, each string with this anchor is looked up by its own
   hash. It goes if an earlier document holds it too.

A chunk asks about an anchor, its surroundings or a string once, for the smallest
doc_id that it holds there. Each is looked up by its own hash, so however many
documents share a phrase in different sentences, their strings are dealt out evenly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainprice.llm.chunks import answers_of, ask, bucket_count, chunk_rows, pack_documents
from chainprice.llm.words import mix, powers, text_bytes, word_table

LENGTH = 50
GRAM = 25
#: Buckets of strings for each bucket of anchors, which are fewer.
STRING_BUCKETS = 8

REMOVED, OPEN = 1, 2
#: Chunks are counted up to this number.
MANY = 127
NO_ID = np.iinfo(np.int64).max
ASKED = np.dtype([("key", np.uint64), ("doc", np.int64)])
_BYTES = word_table(b"", fold_case=False)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by its first."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


class Hashes:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[:-1], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, the first and last byte it can reach, its hash and that of its surroundings.

    Last, for each string of LENGTH bytes: the upper half of its anchor's hash, or 0 if it crosses the end of a text.
    """
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(np.uint32)
    hashes = Hashes(data)
    grams = (hashes.between(np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1)) >> np.uint64(32)).astype(np.uint32)
    width = LENGTH - GRAM + 1
    least = _sliding(grams, width, np.minimum)
    for end in offsets[1:-1]:  # strings that cross the end of a text don't count
        least[max(0, end - LENGTH + 1) : end] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint32), least, np.zeros(width - 1, np.uint32)])
    at = np.flatnonzero((_sliding(padded, width, np.maximum) == grams) & (grams > 0))
    text = np.searchsorted(offsets, at, "right") - 1
    low = np.maximum(at - (LENGTH - GRAM), offsets[text])
    high = np.minimum(at + LENGTH, offsets[text + 1])
    around = mix(hashes.between(low, high) + (at - low).astype(np.uint64) * np.uint64(64) + (high - at).astype(np.uint64))
    return text, low, high, hashes.between(at, at + GRAM), around, least


class Questions:
    """What a chunk asks about some hashes: each once, for the smallest doc_id that holds it there."""

    def __init__(self, hashes: np.ndarray, docs: np.ndarray) -> None:
        order = np.lexsort((docs, hashes))
        new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)]
        first = order[new]
        #: For each hash, its question.
        self.of = np.empty(len(order), np.int64)
        self.of[order] = np.cumsum(new) - 1
        self.asked = np.empty(len(first), ASKED)
        self.keys = self.asked["key"] = hashes[first]
        self.asked["doc"] = docs[first]
        #: Whether a document of this chunk with a smaller doc_id has the same hash.
        self.later = docs > self.asked["doc"][self.of]


class ChunkAnchors:
    """The anchors of a chunk, and what it asks about them."""

    def __init__(self, row: dict) -> None:
        self.data, self.offsets = text_bytes(pa.array(row["texts"], pa.string()))
        self.text, self.low, self.high, self.anchor, self.around, self.least = anchors(self.data, self.offsets)
        self.ids = np.array([NO_ID if x is None else x for x in row["doc_ids"]], np.int64)
        self.doc = self.ids[self.text]
        self.anchors = Questions(self.anchor, self.doc)
        # Of several surroundings of an anchor in this chunk, two are enough to tell that they differ.
        _, first = np.unique(self.around, return_index=True)
        self.kinds = np.minimum(np.bincount(self.anchors.of[first], minlength=len(self.anchors.keys)), 2)
        self.asked = np.repeat(self.anchors.keys, self.kinds)

    def look_around(self, row: dict, buckets: int) -> None:
        """Having heard how often each anchor occurs, ask about the surroundings of those that repeat."""
        answers = answers_of(row, self.asked, buckets, np.dtype(np.uint8), "anchors")
        self.times = answers[np.cumsum(self.kinds) - self.kinds][self.anchors.of]
        uses = np.bincount(self.anchors.of, minlength=len(self.anchors.keys))[self.anchors.of]
        self.again = np.flatnonzero((self.times > 1) | (uses > 1))
        self.arounds = Questions(self.around[self.again], self.doc[self.again])

    def states(self, row: dict, buckets: int) -> np.ndarray:
        """For each anchor: whether all around it goes, or its strings must be compared."""
        self.look_around(row, buckets)
        answers = answers_of(row, self.arounds.keys, buckets, np.dtype(np.uint8), "arounds")[self.arounds.of]
        # Every chunk with this anchor has it in these surroundings only.
        alike = (self.times[self.again] == answers & MANY) & (answers & MANY < MANY)
        states = np.zeros(len(self.anchor), np.uint8)
        states[self.again] = np.where((answers > MANY) | self.arounds.later, REMOVED, np.where(alike, 0, OPEN))
        return states


def _count(asked: np.ndarray) -> np.ndarray:
    """How often each anchor is asked about. Here 32 bits will do, as a higher count only means more questions."""
    _, which, counts = np.unique(asked, return_inverse=True, return_counts=True)
    return np.minimum(counts, MANY).astype(np.uint8)[which]


def _count_alike(asked: np.ndarray) -> np.ndarray:
    """In how many chunks each stretch occurs, plus MANY + 1 if a document with a smaller doc_id has it too."""
    _, which, counts = np.unique(asked["key"], return_inverse=True, return_counts=True)
    return np.minimum(counts, MANY).astype(np.uint8)[which] + np.uint8(MANY + 1) * _held_before(asked)


class OpenStrings:
    """The strings of LENGTH bytes that have a chunk's open anchors, and what it asks about them."""

    def __init__(self, found: ChunkAnchors, states: np.ndarray) -> None:
        left = np.flatnonzero(states == OPEN)
        count = found.high[left] - found.low[left] - LENGTH + 1
        start = np.arange(count.sum()) + np.repeat(found.low[left] - np.cumsum(count) + count, count)
        own = found.least[start] == np.repeat((found.anchor[left] >> np.uint64(32)).astype(np.uint32), count)
        self.start = np.unique(start[own])
        self.doc = found.ids[np.searchsorted(found.offsets, self.start, "right") - 1]
        self.strings = Questions(Hashes(found.data).between(self.start, self.start + LENGTH), self.doc)


def _held_before(asked: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller doc_id holds each string too."""
    order = np.lexsort((asked["doc"], asked["key"]))
    keys, docs = asked["key"][order], asked["doc"][order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    before = np.empty(len(keys), bool)
    before[order] = docs > docs[np.flatnonzero(new)][np.cumsum(new) - 1]
    return before


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by a string of LENGTH bytes that also starts in a document with a smaller doc_id.

    Texts are taken as UTF-8 bytes; null counts as empty. Strings lie within one
    document and are judged on the input. Returns doc_id, n_bytes, n_removed,
    n_spans (removed runs), kept (the bytes left) and kept_sha256. A document
    without an id counts as the last. Rows with the same doc_id don't take from
    each other.
    """
    chunks = pack_documents(docs, doc_id, text)
    buckets = bucket_count(chunks)

    def about_anchors(row: dict) -> tuple[np.ndarray, np.ndarray]:
        keys = ChunkAnchors(row).asked
        return keys, (keys >> np.uint64(32)).astype(np.uint32)

    known = ask(chunks, buckets, about_anchors, np.dtype(np.uint32), _count, "anchors")

    def about_surroundings(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found = ChunkAnchors(row)
        found.look_around(row, buckets)
        return found.arounds.keys, found.arounds.asked

    known = ask(known, buckets, about_surroundings, ASKED, _count_alike, "arounds")

    def about_strings(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found = ChunkAnchors(row)
        left = OpenStrings(found, found.states(row, buckets)).strings
        return left.keys, left.asked

    known = ask(known, buckets * STRING_BUCKETS, about_strings, ASKED, _held_before, "held")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chunk_rows(batches):
            found = ChunkAnchors(row)
            data, offsets = found.data, found.offsets
            states = found.states(row, buckets)
            gone, left = states == REMOVED, OpenStrings(found, states)
            strings = left.strings
            before = answers_of(row, strings.keys, buckets * STRING_BUCKETS, np.dtype(bool), "held")[strings.of]
            more = left.start[before | strings.later]
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, np.concatenate([found.low[gone], more]), 1)
            np.add.at(edges, np.concatenate([found.high[gone], more + LENGTH]), -1)
            removed = np.cumsum(edges[:-1]) > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = removed[inner]
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
            kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "n_bytes": pa.array(np.diff(offsets)),
                    "n_removed": pa.array(total(removed)),
                    "n_spans": pa.array(total(begins)),
                    "kept": pa.array(kept, pa.binary()),
                    "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                }
            )

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    return known.mapInArrow(cut_out, schema)
