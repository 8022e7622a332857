"""Packing and token files with a small tokenizer that the tests make, against direct encoding."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from chainprice.llm.packing import best_fit, pack_documents, packed_sequences
from chainprice.llm.token_files import Encoder, WordIds, token_ranges, write_tokens

SCHEMA = "doc_id bigint, text string, ids string"


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A made-up tokenizer with a few merges that lower-cases and parts letters from other signs."""
    merges = [("a", "b"), ("ab", "c</w>"), ("Ã", "©"), ("b", "a")]
    signs = sorted({*pre_tokenizers.ByteLevel.alphabet()})
    vocab = {x: i + 3 for i, x in enumerate([*signs, *(s + "</w>" for s in signs), "ab", "abc</w>", "Ã©", "ba"])}
    made = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix="</w>"))
    made.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    split = pre_tokenizers.Split(pattern=_pattern(), behavior="removed", invert=True)
    made.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    path = str(tmp_path_factory.mktemp("tokenizer") / "made_up.json")
    made.save(path)
    return path


def _pattern():
    from tokenizers import Regex

    return Regex(r"'s|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def made_up_texts(count=150):
    draw = random.Random(4)
    words = ["abc", "ABC,", "é", "É!", "Ã©", "Ã", "ab's", "x9", "東京", "ba...", "?!", "é", "İb", "ªb", "a\u0085b", "Σας"]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 3, 8, 20, 60]))) for _ in range(count)]
    return [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (903, "abc " * 400), (None, "ab"), (1, texts[1])]


def expected_ids(path, text, end_id):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end_id]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_encode_as_whole_texts_do(tokenizer):
    texts = pa.array([text for _, text in made_up_texts()])
    by_word, whole = Encoder(tokenizer, True), Encoder(tokenizer, False)
    assert by_word.letters
    for _ in range(2):  # the second time from memory
        for found, direct in zip(by_word(texts), whole(texts)):
            assert found.tolist() == direct.tolist()


def test_words_used_most_are_remembered(tokenizer):
    encoder, whole = Encoder(tokenizer, True, remembered=40), Encoder(tokenizer, False)
    letters = "abcdefghij"
    blocks = [["abc ba " * 50], *([" ".join(a + b + c for b in letters for c in "xyz") + " É!?"] for a in letters)]
    for block in blocks:  # made-up words, more than are remembered
        for found, direct in zip(encoder(pa.array(block)), whole(pa.array(block))):
            assert found.tolist() == direct.tolist()
    assert len(encoder.known) <= 40 + 33
    assert {"abc", "ba"} <= {*encoder.known.words.to_pylist()}


def test_words_with_equal_hashes_are_told_apart():
    known, hashes = WordIds(), np.array([5, 5], np.uint64)  # made-up hashes
    words = pa.array(["one", "two"])
    known.add(words[:1], hashes[:1], np.array([7, 8], np.uint32), np.array([2]))
    assert known.find(words, hashes).tolist() == [0, -1]


def test_token_files_are_read_back_as_written(spark, tokenizer, tmp_path):
    rows = [(i, text) for i, text in made_up_texts() if i is not None and (i, text) != (1, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)
    path = str(tmp_path / "tokens")
    write_tokens(docs, path, tokenizer, end_id=2, by_word=True)
    found = sorted(token_ranges(spark, path).collect(), key=lambda r: r.start)
    expected, start = [], 0
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = expected_ids(tokenizer, text, 2)
        expected.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert [tuple(r) for r in found] == expected


def test_packed_documents(spark, tokenizer):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    packed = pack_documents(docs, tokenizer, capacity=64, end_id=1, by_word=True)
    found = packed.collect()
    pieces = Counter()
    for i, text in rows:
        ids = expected_ids(tokenizer, text, 1)
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            pieces[i, piece, start, len(part), crc(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == pieces
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append(r)
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == np.cumsum([0, *(r.length for r in held)])[:-1].tolist()
        assert sum(r.length for r in held) <= 64
    total = sum(r.length for r in found)
    assert len(sequences) <= 1.03 * total / 64 + 1
    joined = {r.sequence_id: bytes(r.ids) for r in packed_sequences(packed).collect()}
    assert joined == {s: b"".join(bytes(r.ids) for r in held) for s, held in sequences.items()}


def test_no_documents_to_pack(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).collect() == []


def one_by_one(lengths, capacity):
    """How many sequences best fit needs when it places one document after another."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        able = [g for g in gaps if g >= length]
        if able:
            gaps.remove(min(able))
        gaps.append((min(able) if able else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(6))
def test_rounds_need_as_many_sequences_as_one_document_at_a_time(seed):
    draw = random.Random(seed)
    capacity = 100
    lengths = [min(capacity, int(draw.expovariate(1 / draw.choice([3, 20, 60]))) + 1) for _ in range(800)]
    counts = Counter(lengths)
    filled, documents = Counter(), Counter()
    slots = best_fit(counts, capacity).tolist()
    for (length, rank, first, each, offset), after in zip(slots, [*slots[1:], (0, 0)]):
        end = after[1] if after[0] == length else counts[length]
        for i in range(end - rank):
            assert filled[first + i // each] == offset + i % each * length
            filled[first + i // each] += length
            documents[length] += 1
    assert documents == counts and max(filled.values()) <= capacity
    assert len(filled) == one_by_one(lengths, capacity)


def test_few_rounds_for_a_large_corpus():
    counts = {length: 10**9 // length for length in range(1, 4097)}
    assert len(best_fit(counts, 4096)) < 50_000
