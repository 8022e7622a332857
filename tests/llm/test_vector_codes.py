"""Vector codes against a plain version in Python's whole numbers, on made-up vectors."""

import math
import random

import numpy as np

from chainprice.llm.vector_codes import NearestEntries, encode_vectors, fit_codebooks

SCHEMA = "vec_id bigint, embedding array<float>, code string, note string"


def made_up_vectors(n=300, length=16):
    draw = random.Random(7)
    centres = [[draw.gauss(0, 0.3) for _ in range(length)] for _ in range(6)]
    rows = [(i, [float(np.float32(c + draw.gauss(0, 0.05))) for c in draw.choice(centres)]) for i in range(n)]
    rows += [(n + i, rows[5][1]) for i in range(40)]  # one vector many times
    rows += [(n + 50, [0.25] * length), (n + 51, [-0.25] * length), (n + 52, [1e30] + [0.0] * (length - 1))]
    return rows


def by_hand(rows, parts=4, size=5, rounds=3):
    """Codes and errors by id, and the codebooks, comparing every part with every entry."""
    limit = 1 << 26
    whole = {i: [max(-limit, min(limit, math.floor(x * 4096))) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    first = sorted(cut)[:size]
    books = [[cut[i][p] for i in first] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((apart(part, entry), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for v in cut.values():
                held[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(x) // len(h) for x in zip(*h)) if h else entry for h, entry in zip(held, book)]
    found = {i: [nearest(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in v), sum(d for d, _ in v)) for i, v in found.items()}, books


def test_codes_equal_comparing_all_entries(spark):
    rows = made_up_vectors()
    odd = [(900, None), (901, [float("nan")] * 16), (902, [None] * 16), (903, [float("inf")] + [0.0] * 15), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(i, v, "old", f"n{i}") for i, v in rows + odd], SCHEMA).repartition(5)
    books = fit_codebooks(table, parts=4, size=5, rounds=3)
    expected, expected_books = by_hand(rows)
    assert books.entries.tolist() == [[list(entry) for entry in book] for book in expected_books]
    found = encode_vectors(table, books)
    assert found.columns == ["vec_id", "note", "code", "error"]
    found = found.collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == expected
    assert all(r.note == f"n{r.vec_id}" for r in found) and len(found) == len(rows)


def test_decoded_vectors_are_as_far_off_as_their_errors(spark):
    rows = [row for row in made_up_vectors() if max(row[1]) < 2]
    table = spark.createDataFrame([(i, v, None, None) for i, v in rows], SCHEMA)
    books = fit_codebooks(table, parts=4, size=16)
    found = encode_vectors(table, books).orderBy("vec_id").collect()
    decoded = books.decode(np.array([list(r.code) for r in found]))
    off = ((decoded - np.array([v for _, v in sorted(rows)])) ** 2).sum(axis=1)
    assert np.allclose(off, [r.error / 4096**2 for r in found], atol=0.005)
    spread = np.array([v for _, v in rows]).var(axis=0).sum()
    assert off.mean() < 0.1 * spread


def test_fewer_vectors_than_entries_and_none(spark):
    table = spark.createDataFrame([(1, [0.5] * 10, None, None), (2, [-0.5] * 10, None, None)], SCHEMA)
    books = fit_codebooks(table)
    assert books.entries.shape == (8, 2, 2)
    assert [(bytes(r.code), r.error) for r in encode_vectors(table, books).orderBy("vec_id").collect()] == [
        (bytes(8), 0),
        # The padding of the last parts is equal in both vectors.
        (bytes([1, 1, 1, 1, 1, 0, 0, 0]), 0),
    ]
    empty = table.limit(0)
    assert encode_vectors(empty, fit_codebooks(empty)).collect() == []


def test_cells_with_equal_hashes_are_told_apart():
    draw = np.random.default_rng(3)
    find = NearestEntries(draw.integers(-2000, 2000, (16, 4)))
    find.steps = np.zeros(4, np.uint64)  # every cell has the same hash
    parts = draw.integers(-2000, 2000, (500, 4))
    apart = ((parts[:, None] - find.entries) ** 2).sum(axis=2)
    nearest, least = find(parts)
    assert (nearest == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()
