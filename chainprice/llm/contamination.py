"""Benchmark passages inside documents, found by suffix arrays over the documents.

Every task sorts the word suffixes of its documents into a suffix array and
looks up the benchmark's suffixes in it by binary search. A run of words that
matches for a whole window marks its words in the document. Matches that go on
one word further in both texts are the same passage, so they join into verbatim
matches of full length, with their places in the document and in the item.

The benchmark travels to the tasks in blocks of bounded size. Each block is
held against all documents, so a benchmark of any size gives whole results. The
result of a block is stored before the next one is read, so no process ever
holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainprice.llm.words import ALPHANUMERIC, slices, word_hashes
from chainprice.sources.tables import stored

WINDOW = 10
#: Characters of benchmark text that are held against the documents at once.
BLOCK_CHARS = 1 << 24
#: A verbatim match: the item, the first words in the document and in the item (from 0), and its words.
MATCH = "struct<item_id: string, start: bigint, item_start: bigint, length: bigint>"
MATCH_FIELDS = ("item_id", "start", "item_start", "length")


def _ranks(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1, 2, 4 ... words: the rank of the run that begins at each word, among all of that length.

    This is the prefix doubling that builds suffix arrays, stopped at the longest window.
    """
    ranks, span = [np.unique(words, return_inverse=True)[1].astype(np.uint64)], 1
    while span * 2 <= longest:
        last = ranks[-1]
        ahead = np.zeros_like(last)
        ahead[:-span] = last[span:] + np.uint64(1)
        ranks.append(np.unique((last << np.uint64(32)) | ahead, return_inverse=True)[1].astype(np.uint64))
        span *= 2
    return ranks


def _prefixes(ranks: list[np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
    """Keys that are equal where runs of so many words are, and sort as their first half does."""
    level = length.bit_length() - 1
    return (ranks[level][at] << np.uint64(32)) | ranks[level][at + length - (1 << level)]


class Passages:
    """The windows of some benchmark items, ready to be looked up in documents."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self.words, first = word_hashes(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        sizes = np.diff(first)
        self.names = [name for name, _ in items]
        self.first = first
        self.known = np.unique(self.words)
        self.lengths = {}  # of windows: their first words and items
        for length in np.unique(np.minimum(sizes[sizes > 0], window)):
            items_with = np.flatnonzero(np.minimum(sizes, window) == length)
            starts = [np.arange(first[i], first[i + 1] - length + 1) for i in items_with]
            self.lengths[int(length)] = (np.concatenate(starts), np.repeat(items_with, [len(s) for s in starts]))

    def search(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Where windows occur: their length, first words in the documents, items, and first words in those."""
        if not len(words) or not self.lengths:
            return
        place = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        known = self.known[place] == words
        breaks = np.flatnonzero(~known)
        # Words until the next one that no item has, or the document's end: only longer suffixes can match.
        run = np.append(breaks, len(words))[np.searchsorted(breaks, np.arange(len(words)))]
        run = np.minimum(run, np.repeat(first[1:], np.diff(first))) - np.arange(len(words))
        near = np.zeros(len(words) + 1, np.int64)
        shortest = min(self.lengths)
        starts = np.flatnonzero(run >= shortest)
        if not len(starts):
            return
        np.add.at(near, starts, 1)
        np.add.at(near, starts + np.minimum(run[starts], max(self.lengths)), -1)
        kept = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        # Suffixes of the kept words; the benchmark's words follow, so ranks hold for both.
        ranks = _ranks(np.concatenate([words[kept], self.words]), max(self.lengths))
        for length, (asked, items) in self.lengths.items():
            at = np.flatnonzero(run[kept] >= length)
            keys = _prefixes(ranks, at, length)
            order = np.argsort(keys, kind="stable")  # the suffix array, by prefixes of this length
            wanted = _prefixes(ranks, asked + len(kept), length)
            low = np.searchsorted(keys[order], wanted, "left")
            count = np.searchsorted(keys[order], wanted, "right") - low
            found = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            yield length, kept[at[order[found]]], np.repeat(items, count), np.repeat(asked - self.first[items], count)


def _longest_matches(doc: np.ndarray, item: np.ndarray, start: np.ndarray, item_start: np.ndarray, window: int) -> np.ndarray:
    """Join windows into matches of full length and keep the longest of each document and item.

    Returns rows of document, item, start, start in the item and length. Of matches of
    equal length, the first in the document counts, then the first in the item.
    """
    shift = start - item_start
    order = np.lexsort((start, shift, item, doc))
    doc, item, shift, start = doc[order], item[order], shift[order], start[order]
    goes_on = (np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(shift) == 0) & (np.diff(start) == 1)
    begins = np.flatnonzero(np.append(True, ~goes_on))
    length = np.diff(np.append(begins, len(doc))) + window - 1
    doc, item, shift, start = doc[begins], item[begins], shift[begins], start[begins]
    order = np.lexsort((start - shift, start, -length, item, doc))
    rows = np.stack([doc, item, start, start - shift, length], axis=1)[order]
    return rows[np.append(True, np.any(np.diff(rows[:, :2], axis=0) != 0, axis=1))]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add n_words, n_hit, matches, longest_match, items and contaminated to every document.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one. n_hit counts the document's words inside any occurrence of a
    window. matches holds the longest verbatim match of every item found (see
    ``MATCH``), and longest_match the words of the longest among them. items lists
    the ids of the items found, as sorted strings. Case is ignored for A-Z. Null
    and empty texts have no words: such items match nothing. Items without an id
    count in all but ``items``. Items with the same text or id are matched one by one.
    Columns of the documents with the names of added ones are replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text)).where(F.length(item_text) > 0)
    found = docs.drop("n_words", "n_hit", "matches", "longest_match", "items", "contaminated", "__spans").withColumns(
        {
            "n_words": F.lit(0).cast("bigint"),
            "matches": F.array().cast(f"array<{MATCH}>"),
            "__spans": F.array().cast("array<array<bigint>>"),
        }
    )
    block: list[tuple[str | None, str]] = []
    size = 0
    for row in items.toLocalIterator():
        if block and size + len(row[1]) > block_chars:
            found, block, size = stored(_searched(found, text, block, window), "passages"), [], 0
        block.append(tuple(row))
        size += len(row[1])
    none = F.lit(0).cast("bigint")
    ids = F.filter(F.transform("matches", lambda match: match["item_id"]), lambda name: name.isNotNull())
    return (
        _searched(found, text, block, window)
        .withColumns(
            {
                "n_hit": F.aggregate("__spans", none, lambda total, span: total + span[1] - span[0]),
                "longest_match": F.coalesce(F.array_max(F.transform("matches", lambda match: match["length"])), none),
                "items": F.array_sort(F.array_distinct(ids)),
                "contaminated": F.size("__spans") > 0,
            }
        )
        .drop("__spans")
    )


def _searched(found: DataFrame, text: str, items: list[tuple[str | None, str]], window: int) -> DataFrame:
    """Add what one block of items marks to the marks so far."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items, window)
        for batch in slices(batches, text):
            words, first = word_hashes(batch.column(text), ALPHANUMERIC)
            edges = np.zeros(len(words) + 1, np.int64)
            matches = batch.column("matches").to_pylist()
            spans = batch.column("__spans").to_pylist()
            for doc in [i for i, before in enumerate(spans) if before]:
                for start, end in spans[doc]:
                    edges[first[doc] + start] += 1
                    edges[first[doc] + end] -= 1
            for length, at, hit, hit_at in passages.search(words, first):
                if not len(at):
                    continue
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
                holder = np.searchsorted(first, at, "right") - 1
                for doc, item, *place in _longest_matches(holder, hit, at - first[holder], hit_at, length).tolist():
                    matches[doc].append(dict(zip(MATCH_FIELDS, (passages.names[item], *place))))
            marked = np.cumsum(edges[:-1]) > 0
            for doc in np.unique(np.searchsorted(first, np.flatnonzero(marked), "right") - 1):
                inside = np.concatenate([[False], marked[first[doc] : first[doc + 1]], [False]])
                spans[doc] = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist()
            new = {
                "n_words": pa.array(np.diff(first), pa.int64()),
                "matches": pa.array(matches, batch.schema.field("matches").type),
                "__spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            }
            yield pa.record_batch(
                [new.get(name, column) for name, column in zip(batch.schema.names, batch.columns)],
                names=batch.schema.names,
            )

    return found.mapInArrow(search, found.schema)
