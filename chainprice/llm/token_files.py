"""Token ids of a corpus in files that give any token without decoding those before it.

Ids are stored as directly addressable codes (Brisaboa, Ladra and Navarro,
2013). The lowest eight bits of all ids form the first level. A bitmap marks the
ids that have more bits, whose next eight form the second level, and so on. The
place of an id's next chunk is the number of marks before it, which a directory
of running counts answers at once.

A token file is a Parquet table of blocks, written and read by Spark, so it can
lie in any store. Documents are in ascending order of their id.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainprice.llm.words import slices, word_hashes, word_table

#: Bits of the bitmap for each count in the directory.
STRIDE = 512
#: Bytes of text in a block; a longer text has a block of its own.
BLOCK_BYTES = 1 << 20
#: Words whose ids a worker remembers, at about 60 bytes each; more are held while a block is encoded.
REMEMBERED = 3 << 17
#: Hashes of words with their case.
EXACT = word_table(b" \t\n\x0b\x0c\r", fold_case=False)

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SCHEMA = (
    "part int, block int, first_token bigint, doc_ids array<bigint>, doc_ends array<bigint>,"
    " levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


@dataclass(frozen=True)
class AddressableCodes:
    """Ids in chunk levels; each level is its chunks, its continuation bitmap and the bitmap's rank directory."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def encode(cls, ids: np.ndarray) -> AddressableCodes:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            bits = np.packbits(more, bitorder="little")
            bits = np.concatenate([bits, np.zeros(-len(bits) % (STRIDE // 8), np.uint8)])
            marks = np.bitwise_count(bits).reshape(-1, STRIDE // 8).sum(axis=1)
            levels.append((rest.astype(np.uint8), bits, (np.cumsum(marks) - marks).astype(np.uint32)))
            rest = rest[more] >> np.uint32(8)
        return cls(levels)

    @classmethod
    def load(cls, levels: list[dict]) -> AddressableCodes:
        kinds = {"chunks": np.uint8, "more": np.uint8, "ranks": np.uint32}
        return cls([tuple(np.frombuffer(x[name], kind) for name, kind in kinds.items()) for x in levels])

    def dump(self) -> list[dict]:
        return [dict(zip(("chunks", "more", "ranks"), (part.tobytes() for part in level))) for level in self.levels]

    def _rank(self, level: int, at: int) -> int:
        """Marks before a place in a level's bitmap."""
        _, bits, ranks = self.levels[level]
        if at // STRIDE == len(ranks):
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        begin = at // STRIDE * (STRIDE // 8)
        count = int(ranks[at // STRIDE]) + int(np.bitwise_count(bits[begin : at // 8]).sum())
        return count + (int(bits[at // 8]) & ((1 << at % 8) - 1)).bit_count()

    def __getitem__(self, at: int) -> int:
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[at]) << 8 * level
            if not bits[at // 8] >> (at % 8) & 1:
                break
            at = self._rank(level, at)
        return value

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from one place up to another, without decoding others."""
        values = np.zeros(end - start, np.uint32)
        which = np.arange(end - start)
        for level, (chunks, bits, _) in enumerate(self.levels):
            if start == end:
                break
            values[which] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            near = np.unpackbits(bits[start // 8 : end // 8 + 1], bitorder="little")
            which = which[near[start % 8 : start % 8 + end - start].astype(bool)]
            start = self._rank(level, start)
            end = start + len(which)
        return values


class WordIds:
    """The ids of words, in arrays, which take a fraction of the memory that Python objects would.

    Words are found by a hash and then compared, so words with equal hashes are told
    apart.
    """

    def __init__(self) -> None:
        self.words = pa.array([], pa.string())
        self.uses = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.sizes = np.empty(0, np.int32)
        #: All hashes in ascending order, and the place of each one's word.
        self.hashes = np.empty(0, np.uint64)
        self.places = np.empty(0, np.int32)

    def __len__(self) -> int:
        return len(self.words)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, or -1."""
        if not len(self):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self) - 1)
        places = self.places[at]
        same = pc.equal(self.words.take(pa.array(places)), words).to_numpy(zero_copy_only=False)
        return np.where(same, places, -1)

    def add(self, words: pa.Array, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.places = np.insert(self.places, at, order + len(self))
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.words = pa.concat_arrays([self.words, words])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.ids = np.concatenate([self.ids, ids])
        self.sizes = np.concatenate([self.sizes, sizes.astype(np.int32)])

    def keep_most_used(self, number: int) -> None:
        """Forget all but so many words."""
        kept = np.zeros(len(self), bool)
        kept[np.argpartition(-self.uses, number)[:number]] = True
        still = kept[self.places]
        self.hashes, self.places = self.hashes[still], (np.cumsum(kept, dtype=np.int32) - 1)[self.places[still]]
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.words = self.words.filter(pa.array(kept))
        self.uses, self.sizes = self.uses[kept], self.sizes[kept]


def ragged(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words at these places, one after another, and the number of ids of each."""
    starts, counts = (np.cumsum(sizes, dtype=np.int64) - sizes)[which], sizes[which]
    before = np.cumsum(counts, dtype=np.int64) - counts
    return ids[np.repeat(starts - before, counts) + np.arange(counts.sum(dtype=np.int64))], counts


class Encoder:
    """A tokenizer that turns a batch of texts into one array of ids and the number of ids of each text.

    With ``by_word``, each different word is encoded once and remembered, and those
    used least are forgotten first. That is right for tokenizers that drop white space
    and never join words. Most words are Latin letters and perhaps some punctuation
    after them. Such a tokenizer parts the two, and spells each letter alike in every
    word. So the two are remembered apart, and the letters go straight to its model.
    """

    def __init__(self, path: str, by_word: bool, remembered: int = REMEMBERED) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = by_word
        self.remembered = remembered
        self.known = WordIds()
        #: How the model spells each Latin letter, and the signs that are parted from letters before them.
        self.letters, self.signs = self._spelling() if by_word else ({}, "")
        self.stem = f"[{''.join(map(chr, self.letters))}]+"
        self.plain = f"^(?P<stem>{self.stem})(?P<signs>[{re.escape(self.signs)}]*)$"
        lower = pc.utf8_lower(pa.array(map(chr, self.letters), pa.string())).to_pylist()
        self.folds_case = all(self.letters.get(ord(x)) == y for x, y in zip(lower, self.letters.values()))

    def _spelling(self) -> tuple[dict[int, str], str]:
        """Letters and signs, if the tokenizer only spells letters and parts them from signs."""
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normal is None or parts is None:
            return {}, ""
        spell = lambda text: [part for part, _ in parts.pre_tokenize_str(normal.normalize_str(text))]
        alone = {c: spell(chr(c)) for c in range(0x250) if chr(c).isalpha()}
        letters = {c: found[0] for c, found in alone.items() if len(found) == 1}
        every, spelt = "".join(map(chr, letters)), "".join(letters.values())
        signs = "".join(c for c in string.punctuation if spell(every + c) == [spelt, c])
        return (letters, signs) if signs and spell(every + signs) == [spelt, signs] else ({}, "")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _parts(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Different parts of words, and the places of each word's two parts among them. The second may be empty."""
        if self.letters:
            found = pc.extract_regex(words, self.plain)
            stems, signs = found.field("stem"), pc.if_else(found.is_valid(), found.field("signs"), "")
            stems = pc.if_else(found.is_valid(), pc.utf8_lower(stems) if self.folds_case else stems, words)
        else:
            stems, signs = words, pa.repeat("", len(words))
        parts = pa.concat_arrays([stems, signs]).dictionary_encode()
        return parts.dictionary, parts.indices.to_numpy().reshape(2, -1)

    def _learn(self, parts: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Encode and remember new parts of words; returns their places."""
        plain = np.zeros(len(parts), bool)
        if self.letters:
            plain = pc.match_substring_regex(parts, f"^{self.stem}$").to_numpy(zero_copy_only=False)
        order = np.argsort(~plain, kind="stable")
        parts, tokenize = parts.take(pa.array(order)), self.tokenizer.model.tokenize
        ids, sizes = [], []
        # No word holds a line feed. One long string is converted much faster than many short ones.
        spelt = "\n".join(parts[: plain.sum()].to_pylist()).translate(self.letters).split("\n") if plain.any() else []
        for found in itertools.chain(
            ([token.id for token in tokenize(word)] for word in spelt), self._ids(parts[plain.sum() :].to_pylist())
        ):
            ids += found
            sizes.append(len(found))
        self.known.add(parts, hashes[order], np.array(ids, np.uint32), np.array(sizes, np.int32))
        return len(self.known) - len(order) + np.argsort(order)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = self._ids(texts.to_pylist())
            return np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.array([len(x) for x in found])
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        uses = words.indices.to_numpy()
        parts, pairs = self._parts(words.dictionary)
        known = self.known
        if len(known) > self.remembered:
            known.keep_most_used(self.remembered // 2)
        hashes = np.zeros(len(parts), np.uint64)
        hashes[pc.binary_length(parts).to_numpy() > 0] = word_hashes(parts, EXACT)[0]
        places = known.find(parts, hashes)
        new = places < 0
        if new.any():
            places[new] = self._learn(parts.filter(pa.array(new)), hashes[new])
        times = np.bincount(uses, minlength=len(words.dictionary))
        np.add.at(known.uses, places[pairs], times)
        ids, sizes = ragged(known.ids, known.sizes, places[pairs.T.ravel()])
        out, counts = ragged(ids, sizes.reshape(-1, 2).sum(axis=1), uses)
        before = np.concatenate([[0], np.cumsum(counts)])
        ends = split.offsets.to_numpy() - split.offsets[0].as_py()
        return out, np.diff(before[ends])


@functools.lru_cache(maxsize=1)
def cached_encoder(path: str, by_word: bool, remembered: int = REMEMBERED) -> Encoder:
    """The encoder that a Python worker keeps from task to task, with the words it remembers."""
    return Encoder(path, by_word, remembered)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    by_word: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the ids of all texts to a new token file, each text followed by ``end_id``.

    A null text counts as empty. Documents without an id come first; rows that
    repeat are written as often.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = cached_encoder(tokenizer, by_word), TaskContext.get().partitionId(), 0
        for block, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            ids, sizes = encoder(batch.column("text"))
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
            yield pa.record_batch(
                {
                    "part": pa.array([part], pa.int32()),
                    "block": pa.array([block], pa.int32()),
                    "first_token": pa.array([first], pa.int64()),
                    "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "doc_ends": pa.array([ends], pa.list_(pa.int64())),
                    "levels": pa.array([AddressableCodes.encode(ids).dump()], pa.list_(LEVEL)),
                }
            )
            first += len(ids)

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"))
    ordered.mapInArrow(encode, SCHEMA).write.parquet(path)


def token_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read a token file: doc_id, start (ids of all documents before it), n_tokens and ids_crc32 per document.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = AddressableCodes.load(row["levels"])
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(codes.read(a, b).astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pa.record_batch(
                    {
                        "part": pa.array([row["part"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(starts + row["first_token"], pa.int64()),
                        "n_tokens": pa.array(ends - starts, pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row for each task that wrote the file.
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("doc_ends", -1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    found = blocks.mapInArrow(read, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def default_tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
