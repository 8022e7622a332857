"""Corpus operators against brute-force versions, on made-up texts with nulls, empty texts and repeated rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from chainprice.llm import chunks, near_duplicates
from chainprice.llm.chat import ChatTemplate, format_conversations, read_conversations
from chainprice.llm.contamination import find_passages
from chainprice.llm.mixing import mix_sources
from chainprice.llm.near_duplicates import near_duplicate_groups
from chainprice.llm.quality import ablations, quality_verdicts
from chainprice.llm.repeats import OPEN, ChunkAnchors, OpenStrings, remove_repeats
from chainprice.llm.sharding import difference, shard_documents
from chainprice.llm.token_files import AddressableCodes
from chainprice.llm.url_rules import judge_urls

SCHEMA = "doc_id bigint, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join(rng.choice(("ab", "cé", "def", "gh", "Ij")) + rng.choice("abcdefghij") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, junk and odd rows."""
    rng = random.Random(5)
    shared = sentence(rng, 60)
    rows = [(i, sentence(rng, rng.randint(1, 200)), f"s{i % 3}") for i in range(40)]
    rows += [(50 + i, f"{sentence(rng, 30)} {shared}\n{sentence(rng, 30)}", "s0") for i in range(6)]
    rows += [(60 + i, rows[39 - i][1], "s1") for i in range(5)]
    rows += [(70 + i, rows[i][1] + " end", "s2") for i in range(10)]
    rows += [(80, None, None), (81, "", "s1"), (82, " \n\t", "s1"), (83, "x " * 90, "s0"), (None, shared, None)]
    return rows + rows[:2]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_measures(docs):
    for r in quality_verdicts(docs).collect():
        words = WORD.findall(r.text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_ablations_count_what_only_one_rule_rejects(docs):
    found = {r.rule: r for r in ablations(quality_verdicts(docs), "v1").collect()}
    assert found["few_words"].n_failed >= found["few_words"].n_only > 0
    assert all(r.n_failed == 0 for r in ablations(quality_verdicts(docs.limit(0)), "v1").collect())


def near_duplicates_by_hand(texts):
    """doc_id, number of shingles and least doc_id of the group, from comparing all pairs."""
    sets = []
    for _, text, _ in texts:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r[0] for r in texts]
    least = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in set(group)}
    return sorted(((i, len(s), least[g]) for i, s, g in zip(ids, sets, group)), key=repr)


def test_near_duplicates_equal_brute_force(docs, texts):
    expected = near_duplicates_by_hand(texts)
    found = near_duplicate_groups(docs, shingle=4).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [16, 512])
def test_wide_buckets_of_near_duplicates_lose_no_link(spark, monkeypatch, block):
    # Made-up texts around one original that isn't among them: many pairs are just under the limit, some above it.
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(5)
    original = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(120):
        words = list(original)
        for at in draw.sample(range(200), draw.choice([2, 4, 6, 8])):
            words[at] = f"x{i}_{at}"
        texts.append((i, " ".join(words), "a"))
    expected = near_duplicates_by_hand(texts)
    assert 1 < len({least for _, _, least in expected}) < 120
    found = near_duplicate_groups(spark.createDataFrame(texts, SCHEMA), shingle=4).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected


def test_connecting_links_join_what_all_links_join():
    draw = np.random.default_rng(1)
    for density in (0.005, 0.02, 0.2):
        alike = draw.random((80, 80)) < density
        alike |= alike.T
        component = draw.integers(0, 60, 80)

        def groups(links):
            label = component.copy()
            for i, j in links:
                label[label == label[j]] = label[i]
            return {tuple(np.flatnonzero(label == x)) for x in label}

        links = near_duplicates.connecting_links(alike, component)
        assert groups(links) == groups(np.argwhere(alike))
        assert len(links) == len(set(component)) - len(groups(links))


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 500])
def test_repeats_equal_brute_force(docs, texts, monkeypatch, chunk_bytes):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", chunk_bytes)
    data = [(float("inf") if i is None else i, (t or "").encode()) for i, t, _ in texts]
    expected = []
    for i, text in data:
        gone = set()
        for p in range(len(text) - 49):
            if any(j < i and text[p : p + 50] in other for j, other in data):
                gone.update(range(p, p + 50))
        kept = bytes(b for p, b in enumerate(text) if p not in gone)
        spans = sum(p - 1 not in gone for p in gone)
        expected.append((len(text), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = remove_repeats(docs).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == sorted(expected)
    assert remove_repeats(docs.limit(0)).collect() == []


def test_a_phrase_in_different_sentences_stays(spark):
    # Made-up sentences around one phrase of 30 bytes. Only the last text repeats a longer string.
    draw = random.Random(2)
    words = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    phrase = words(30)
    texts = [(i, words(30) + phrase + words(30), "a") for i in range(30_000)]
    texts.append((30_000, "-" + texts[17][1][20:71] + "-", "a"))
    found = remove_repeats(spark.createDataFrame(texts, SCHEMA).repartition(8)).where("n_removed > 0").collect()
    assert [(r.doc_id, r.n_removed, r.n_spans) for r in found] == [(30_000, 51, 1)]


def test_strings_around_a_stock_phrase_are_dealt_out():
    # Made-up sentences around one phrase: all differ, so all are open.
    draw = random.Random(8)
    phrase = sentence(draw, 25)
    texts = [f"{sentence(draw, 12)} {phrase} {sentence(draw, 12)}" for _ in range(300)]
    found = ChunkAnchors({"chunk": 0, "doc_ids": list(range(300)), "texts": texts})
    hot = np.bincount(np.unique(found.anchor, return_inverse=True)[1]).argmax()
    inside = np.unique(found.anchor, return_inverse=True)[1] == hot
    assert inside.sum() == 300
    asked = OpenStrings(found, np.where(inside, OPEN, 0)).strings.asked
    assert len(np.unique(asked["key"])) == len(asked) > 300
    assert np.bincount((asked["key"] % np.uint64(8)).astype(np.int64)).max() < len(asked) / 4


def shingles(words):
    return np.array([hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)], np.int64).view(np.uint64)


def similar_windows(a, b):
    """Whether any 46 or more shingles of each, as many in both, are similar enough, from comparing all."""
    for n in range(46, min(len(a), len(b)) + 1):
        for one in (set(a[i : i + n]) for i in range(len(a) - n + 1)):
            for j in range(len(b) - n + 1):
                shared = len(one.intersection(b[j : j + n]))
                if 100 * shared >= 80 * (2 * len(one) - shared):
                    return True
    return False


def test_benchmark_passages(spark, docs, texts):
    shared = texts[-3][1]
    items = spark.createDataFrame([(1, shared), (2, None), (3, "zz yy"), (4, shared.upper())], "item_id int, text string")
    for block in (1 << 24, 10):
        found = {r.doc_id: r for r in find_passages(docs, items, block_chars=block).collect()}
        assert all(found[i].contaminated and found[i].n_hit >= 60 and "1" in found[i]["items"] for i in range(50, 56))
        assert found[80].n_words == 0 and not found[81].contaminated


def test_codes_give_any_token():
    ids = np.random.default_rng(2).integers(0, 1 << 20, 3000).astype(np.uint32) >> np.random.default_rng(4).integers(0, 20, 3000).astype(np.uint32)
    codes = AddressableCodes.load(AddressableCodes.encode(ids).dump())
    assert [codes[i] for i in range(3000)] == ids.tolist()
    assert codes.read(511, 2049).tolist() == ids[511:2049].tolist() and len(codes.read(7, 7)) == 0


def test_mix_and_shards(docs, texts):
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(texts) and all(0 <= r.copies <= 2 for r in mixed)
    assert sorted(map(repr, mixed)) == sorted(map(repr, mix_sources(docs).collect()))
    placed = shard_documents(docs, shards=4).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(r.text or "", r.shard) for r in placed}) == len({r.text or "" for r in placed})
    assert difference([8, 7, 6, 5, 4], 2).count(0) in (2, 3)


def test_conversations_round_trip(spark):
    """Made-up turns that hold control strings, backslashes and nulls."""
    tricky = r"\</turn> <\turn><text>\\ ok"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", None), (None, 0, None, "a")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: r for r in read_conversations(format_conversations(turns)).collect()}
    assert found[1].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest() and found[1].valid
    assert found[1].turns_sha256 == hashlib.sha256(f"user\n{tricky}\nassistant\n{tricky}\n".encode()).hexdigest()
    assert not found[2].valid and found[None].n_turns == 1
    with pytest.raises(ValueError):
        ChatTemplate(turn="###", text="##")


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en/", "allow")], "host string, path string, verdict string"
    )
    urls = ["http://x.A.net/en/1?q", "http://x.a.net/de", "http://net", "http://anet.org/en/", None, "no url"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(0, urls[0])], "page_id int, url string")
    found = judge_urls(pages, rules).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in found if r.rule) == [
        (0, "a.net/en/", "allow"), (0, "a.net/en/", "allow"), (1, "net/", "block"),
    ]
    assert len(found) == 7
