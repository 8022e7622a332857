"""Whole results of corpus operators against plain versions, on made-up rows with clashing column names."""

import random
import re

import pytest

import corpus_pipeline
from chainprice.llm.contamination import find_passages
from chainprice.llm.mixing import mix_sources
from chainprice.llm.sharding import shard_documents
from chainprice.llm.url_rules import judge_urls

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"
#: Names that operators use for what they add.
CLASHING = ("size", "copies", "target", "source_size", "source_rows", "shard", "slot", "n_words", "n_hit", "items", "kept")


def passage(draw, n, words="abcdefghij"):
    return " ".join(draw.choice(words) + draw.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(21)
    found = [(i, passage(draw, draw.choice([0, 1, 5, 30, 60, 90])), "en", draw.choice("abbccccd"), 0) for i in range(600)]
    return found + [(700, None, None, None, None), (701, " \n", "en", "a", 0), (702, passage(draw, 5000), "en", "c", 0), found[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


def with_clashes(docs):
    columns = {name: docs["lang"] for name in CLASHING}
    return docs.withColumns(columns)


def poured(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by source: shares by weight, where what a full source can't take goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), {}
    while True:
        open_to_more = [s for s in names if s not in full]
        part = left / sum(weight[s] for s in open_to_more) if open_to_more else 0
        over = [s for s in open_to_more if part * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: part * weight[s] for s in open_to_more}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_mixed_sources_reach_their_targets(docs, rows):
    sizes, taken, target = {}, {}, {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    found = mix_sources(with_clashes(docs)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        assert r.source_size == sizes[r.source]
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
    assert target == pytest.approx(poured(sizes))
    for source, words in taken.items():
        longest = max(r.size for r in found if r.source == source)
        assert abs(words - target[source]) <= max(longest, 0.05 * target[source])
    assert mix_sources(docs.limit(0)).collect() == []


def test_shards_hold_near_equal_bytes(docs, rows):
    found = shard_documents(with_clashes(docs), shards=6).collect()
    assert len(found) == len(rows)
    total, shards = [0] * 6, {}
    for r in found:
        assert r.size == len((r.text or "").encode()) + 8
        total[r.shard] += r.size
        shards.setdefault(r.text or "", set()).add(r.shard)
    assert max(map(len, shards.values())) == 1
    # The longest text alone is more than an even share would be.
    assert sorted(total)[-2] - min(total) <= 0.02 * max(total)
    assert shard_documents(docs.limit(0)).collect() == []


def leaks(text, items, window=10):
    """Words, hit words and items found, by looking for every window in turn."""

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        n = min(window, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(own), len(hit), sorted(found)


def test_benchmark_leaks_equal_brute_force(spark, rows):
    draw = random.Random(9)
    items = [(f"i{k}", passage(draw, draw.choice([2, 9, 10, 25]), "klm")) for k in range(20)] + [("none", None), ("blank", "--")]
    texts = [(i, text, "en", "a", 0) for i, text, *_ in rows[:40]]
    for i in range(60):
        one, other = draw.choice(items[:20])[1], draw.choice(items[:20])[1]
        cut = one.split()[draw.randint(0, 3) :]
        texts.append((1000 + i, f"{passage(draw, 4)} {' '.join(cut).upper()}, {other} {passage(draw, 4)}", "en", "a", 0))
    docs = with_clashes(spark.createDataFrame([*texts, (2000, None, None, None, None)], DOCUMENTS))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_passages(docs, benchmark).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == leaks(r.text, items)
        assert r.contaminated == (r.n_hit > 0)
    assert find_passages(docs.limit(0), benchmark).collect() == []
    assert not any(r.contaminated for r in find_passages(docs, benchmark.limit(0)).collect())


def longest_matches(text, items, window=10):
    """The longest verbatim match of each item, by trying every pair of places."""

    def words(text):
        return re.findall(r"[a-z0-9]+", (text or "").lower())

    own, found = words(text), []
    for item, item_text in items:
        theirs = words(item_text)
        best = (0, 0, 0)
        for i in range(len(own)):
            for j in range(len(theirs)):
                n = 0
                while i + n < len(own) and j + n < len(theirs) and own[i + n] == theirs[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        if theirs and best[0] >= min(window, len(theirs)):
            found.append((item, -best[1], -best[2], best[0]))
    return sorted(found)


@pytest.mark.parametrize("block_chars", [1 << 20, 150])
def test_longest_matches_have_their_places(spark, block_chars):
    """Made-up items of few different words, so that they repeat inside; two stand side by side in each document."""
    draw = random.Random(4)
    items = [(f"i{k}", passage(draw, n, "kl")) for k, n in enumerate([3, 10, 12, 25, 40, 40])]
    texts = []
    for i in range(40):
        parts = [draw.choice(items)[1].split() for _ in range(2)]
        texts.append((i, " ".join([*parts[0][draw.randint(0, 9) :], *parts[1][: draw.randint(5, 40)], passage(draw, 5, "kl")])))
    docs = spark.createDataFrame([*texts, (99, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = find_passages(docs, benchmark, block_chars=block_chars).collect()
    assert len(rows) == 41 and sum(r.longest_match > 10 for r in rows) > 20
    for r in rows:
        expected = longest_matches(r.text, items)
        assert sorted(tuple(m) for m in r.matches) == expected
        assert r.longest_match == max((m[3] for m in expected), default=0)
        assert (r.n_words, r.n_hit, r["items"]) == leaks(r.text, items)


def test_url_verdicts_equal_trying_all_rules(spark):
    draw = random.Random(6)
    host = lambda: ".".join(draw.choice(["a", "b", "net", "org"]) for _ in range(draw.randint(1, 4)))
    path = lambda: "/" + "".join(draw.choice(["x/", "y/", "z"]) for _ in range(draw.randint(0, 3)))
    rules = {(host(), path()): draw.choice(["allow", "block"]) for _ in range(30)}
    urls = [f"http://{host().upper()}{path()}{draw.choice(['', '?q=/x/', '#x'])}" for _ in range(400)] + [None, "", "a.net/x/", "s://"]
    found = judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"),
        spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string"),
    ).collect()
    assert len(found) == len(urls)
    for r in found:
        _, mark, rest = (r.url or "").partition("://")
        name = re.split("[/?#]", rest)[0]
        way = re.split("[?#]", rest[len(name) :])[0]
        assert (r.host, r.path) == (name.lower(), way)
        fits = [(h, p) for h, p in rules if mark and f".{name.lower()}".endswith(f".{h}") and way.startswith(p)]
        longest = max((len(h + p) for h, p in fits), default=None)
        best = {(h + p, rules[h, p]) for h, p in fits if len(h + p) == longest}
        assert (r.rule, r.verdict) in best if best else (r.rule, r.verdict) == (None, "allow")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up English documents: good ones, copies, junk and one that holds a benchmark item."""
    draw = random.Random(13)
    common = "the of and to in is that it was for on with as at by from this have not are".split()

    def prose():
        word = lambda: "".join(draw.choices("abcdefghijklmnoprstuvwy", k=draw.randint(3, 9)))
        sentence = lambda: " ".join(draw.choice(common) if i % 2 else word() for i in range(12)).capitalize() + "."
        return "\n".join(" ".join(sentence() for _ in range(3)) for _ in range(4))

    item = " ".join("".join(draw.choices("klmnop", k=5)) for _ in range(14))
    rows = [(i, prose(), "en", "ab"[i % 2], 0) for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "a", 0) for i in range(5)]
    rows += [(200, f"{prose()} {item}. {prose()}", "en", "b", 0), (201, "buy buy buy " * 40, "en", "a", 0), (202, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_pipeline_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids, kept = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        kept = spark.createDataFrame(stage(spark, kept, corpus).collect(), schema=stage(spark, kept, corpus).schema)
        ids[name] = [r.doc_id for r in kept.collect()]
        if name != "shards":
            assert kept.columns == docs.columns
    good = set(range(60))
    assert good | {200} <= set(ids["quality rules"]) and not {201, 202} & set(ids["quality rules"])
    assert sorted(ids["near duplicates"]) == [*range(60), 200]
    assert sorted(ids["benchmark leaks"]) == [*range(60)]
    assert set(ids["source mix"]) <= good and 70 <= len(ids["source mix"]) <= 110
    assert sorted(ids["shards"]) == sorted(ids["source mix"])


def test_the_pipeline_takes_an_empty_table(spark, corpus, tmp_path):
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
