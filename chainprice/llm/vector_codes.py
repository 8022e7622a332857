"""Short codes for vectors by product quantisation, in whole numbers.

A vector is cut into parts. Each part position has a codebook, and a part is
stored as the index of its nearest entry there. Codebooks are fitted by rounds of
assigning every part and moving each entry to the mean of its parts. All
arithmetic is on integers, so the result doesn't depend on how Spark deals out the
rows.

Most entries are far from most parts. Space is therefore cut into a grid. For
each cell that holds a part, the distances from an entry to the nearest and the
farthest point of the cell say whether it can be nearest anywhere in the cell. A
task remembers the entries that can, by a hash of the cell, and computes exact
distances to those only. That includes ties, so the codes are the same as from
comparing all entries.

Only sums travel between tasks, and only codebooks reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from chainprice.llm.words import mix

#: What a component is multiplied by before it is rounded down.
SCALE = 4096
#: Larger components count as this, so that squared distances of up to 256 components fit in 64 bits.
LIMIT = 1 << 26
#: Bits of a grid cell's side.
CELL_BITS = 7
#: Grid cells that a task remembers for each part position.
REMEMBERED = 1 << 17


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and component, and the length of the vectors they are for."""

    entries: np.ndarray
    length: int

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes (vector, part) stand for, at the centre of the rounding."""
        found = self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)
        return (found[:, : self.length] + 0.5) / SCALE


class NearestEntries:
    """Finds the nearest entry of one codebook for many parts; ties go to the lower index."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.steps = mix(np.arange(1, entries.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.cells = np.empty((0, self.entries.shape[1]), np.int64)
        self.able = np.empty((0, len(self.entries)), bool)

    def _entries_of(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a point of each cell."""
        low = (cells << CELL_BITS)[:, None]
        high = low + (1 << CELL_BITS) - 1
        near = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        far = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        return (near * near).sum(axis=2) <= (far * far).sum(axis=2).min(axis=1)[:, None]

    def _remember(self, keys: np.ndarray, cells: np.ndarray) -> None:
        if len(self.keys) + len(keys) > REMEMBERED:
            self._forget()
        all_keys = np.concatenate([self.keys, keys])
        order = np.argsort(all_keys, kind="stable")
        self.keys = all_keys[order]
        self.cells = np.concatenate([self.cells, cells])[order]
        self.able = np.concatenate([self.able, self._entries_of(cells)])[order]

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part, the index of its nearest entry and the squared distance to it."""
        cells = parts >> CELL_BITS
        keys = mix((cells.view(np.uint64) * self.steps).sum(axis=1, dtype=np.uint64))
        different, first, which = np.unique(keys, return_index=True, return_inverse=True)
        new = ~np.isin(different, self.keys, assume_unique=True)
        if len(self.keys) + new.sum() > REMEMBERED:
            new[:] = True  # all others are forgotten
        self._remember(different[new], cells[first[new]])
        at = np.searchsorted(self.keys, different)[which]
        able = self.able[at]
        able[(self.cells[at] != cells).any(axis=1)] = True  # another cell with the same hash
        nearest = np.zeros(len(parts), np.int64)
        least = np.full(len(parts), np.iinfo(np.int64).max)
        for index, entry in enumerate(self.entries):
            rows = np.flatnonzero(able[:, index])
            apart = parts[rows] - entry
            distance = (apart * apart).sum(axis=1)
            closer = distance < least[rows]
            nearest[rows[closer]], least[rows[closer]] = index, distance[closer]
        return nearest, least


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of equal length as whole numbers: vector, part, component. Missing components of the last part are 0."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(len(vectors), -1)
    return np.pad(scaled, ((0, 0), (0, -scaled.shape[1] % parts))).reshape(len(vectors), parts, -1)


def usable_vectors(vectors: DataFrame, vector: str, length: int | None = None) -> DataFrame:
    """Rows whose vector isn't null or empty and holds finite numbers only, of one length if that is given."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    right = F.lit(True) if length is None else F.size(vector) == length
    return vectors.where(finite & (F.size(vector) > 0) & right)


def fit_codebooks(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 8, size: int = 16, rounds: int = 6
) -> Codebooks:
    """Fit one codebook of ``size`` entries, at most 256, for each part.

    Entries start as the parts of the vectors with the smallest ids (null last, ties
    by components) and are moved ``rounds`` times. An entry without parts stays. With
    fewer vectors there are as many entries. Null, empty and non-finite vectors are
    left out, and so are those that differ in length from the first. Without vectors,
    there are no entries.
    """
    first = usable_vectors(vectors, vector).orderBy(F.col(vec_id).asc_nulls_last(), vector).select(vector).first()
    if first is None:
        return Codebooks(np.empty((parts, 0, 0), np.int64), 0)
    rows = usable_vectors(vectors, vector, len(first[0]))
    start = rows.orderBy(F.col(vec_id).asc_nulls_last(), vector).select(vector).limit(size).collect()
    books = _whole_numbers(pa.array([x[0] for x in start]), parts).swapaxes(0, 1).copy()

    for _ in range(rounds):
        for moved in _totals(rows.select(vector), books):
            books[moved.part, moved.entry, moved.component] = int(moved.total) // moved.n
    return Codebooks(books, len(first[0]))


def _totals(rows: DataFrame, books: np.ndarray) -> list[Row]:
    """For each component of each entry that has parts: their number and sum. As many rows as the codebooks have numbers."""
    parts, size, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book) for book in books]
        count, total = np.zeros((parts, size), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                numbers = _whole_numbers(batch.column(0), parts)
                for part, find in enumerate(finders):
                    nearest, _ = find(np.ascontiguousarray(numbers[:, part]))
                    count[part] += np.bincount(nearest, minlength=size)
                    np.add.at(total[part], nearest, numbers[:, part])
        part, entry = np.nonzero(count)
        used = len(part)
        yield pa.record_batch(
            {
                "part": pa.array(np.repeat(part, width).astype(np.int32)),
                "entry": pa.array(np.repeat(entry, width).astype(np.int32)),
                "component": pa.array(np.tile(np.arange(width, dtype=np.int32), used)),
                "n": pa.array(np.repeat(count[part, entry], width)),
                "total": pa.array(total[part, entry].ravel()),
            }
        )

    sums = rows.mapInArrow(add, "part int, entry int, component int, n bigint, total bigint")
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    return sums.groupBy("part", "entry", "component").agg(F.sum("n").alias("n"), total).collect()


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Replace each vector by its code (one byte per part) and the squared error of that code.

    All other columns stay, except any named ``code`` or ``error``. Vectors that
    ``fit_codebooks`` leaves out have no code and are left out here too.
    """
    parts = len(books.entries)
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    rows = usable_vectors(vectors, vector, books.length).select(*[F.col(f"`{c}`") for c in others], F.col(vector).alias("error"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book) for book in books.entries]
        for batch in batches:
            if batch.num_rows:
                numbers = _whole_numbers(batch.column("error"), parts)
                found = [find(np.ascontiguousarray(numbers[:, part])) for part, find in enumerate(finders)]
                codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
                kept = [batch.column(i) for i in range(batch.num_columns - 1)]
                added = [pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(sum(least for _, least in found))]
                yield pa.record_batch(kept + added, names=[*others, "code", "error"])

    schema = rows.drop("error").schema.add("code", BinaryType()).add("error", LongType())
    return rows.mapInArrow(encode, schema)
