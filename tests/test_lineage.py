"""Connected components of code changes equal a brute-force search."""

from collections import defaultdict

from chainprice.operators.lineage import code_lineage


def brute_force(pairs):
    graph = defaultdict(set)
    for a, b in pairs:
        graph[a]
        graph[b]
        if a is not None and b is not None:
            graph[a].add(b)
            graph[b].add(a)
    out = {}
    for start in graph:
        if start is None:
            continue
        seen, todo = {start}, [start]
        while todo:
            for n in graph[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        out[start] = (min(seen), len(seen))
    return out


def test_lineages_match_brute_force(spark):
    # Made-up variety codes: a long chain, a cycle from a reversed entry, a split,
    # repeats, a self-replacement and an isolated pair.
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]
    pairs = chain + [
        ("x2", "x1"), ("x1", "x2"), ("x1", "x3"), ("x1", "x4"), ("x4", "x5"), ("x4", "x5"),
        ("solo", "solo"), ("p", "q"), ("Z", "a"),
    ]
    df = spark.createDataFrame([(a, b, "k", "replacement") for a, b in pairs], "old_item string, new_item string, country string, reason string")
    got = {r["item"]: (r["lineage"], r["lineage_size"]) for r in code_lineage(df).collect()}
    assert got == brute_force(pairs)
    assert got["c17"] == ("c00", 21)
    assert got["Z"] == ("Z", 2)
