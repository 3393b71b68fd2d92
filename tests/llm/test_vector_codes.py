import hashlib
import math
import os
import random

import numpy as np
import pytest

from animelake.llm.vector_codes import encode_vectors, fit_codebooks, nearest_entries, split_tree, vector_codes_job, whole_vectors


@pytest.mark.parametrize("spread", [3, 50, 2**28])
def test_tree_finds_the_lowest_of_the_nearest_entries(spread):
    draw = np.random.default_rng(spread)
    for size in (1, 4, 5, 16, 90):
        entries = draw.integers(-spread, spread, (size, 3))
        rows = np.concatenate([draw.integers(-spread, spread, (500, 3)), entries])
        index, squared = nearest_entries(rows, entries, split_tree(entries, range(size)))
        distances = ((rows[:, None] - entries[None]) ** 2).sum(2)
        assert (index == distances.argmin(1)).all() and (squared == distances.min(1)).all()


def test_tree_skips_children_that_cannot_hold_the_nearest(monkeypatch):
    import animelake.llm.vector_codes as codes

    entries = np.array([[1000 * (i // 4) + i % 4, 0] for i in range(16)])
    tree = split_tree(entries, range(16))
    compared = []
    plain = codes.squared_distances
    monkeypatch.setattr(codes, "squared_distances", lambda rows, entry: compared.append(len(rows)) or plain(rows, entry))
    nearest_entries(np.repeat(entries, 10, axis=0), entries, tree)
    assert sum(compared) < 160 * 16 / 2


def plain_codes(vectors, parts=8, size=16, rounds=6):
    """Codes by comparing every part with every entry; ``vectors`` are (id, components) by rising id."""
    whole = [(i, [math.floor(4096 * float(x)) for x in v]) for i, v in vectors]
    width = len(whole[0][1]) // parts
    cut = lambda v: [v[width * p : width * (p + 1)] for p in range(parts)]
    books = [list(column) for column in zip(*(cut(v) for _, v in whole[:size]))]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        held = [[[] for _ in book] for book in books]
        for _, v in whole:
            for p, part in enumerate(cut(v)):
                held[p][nearest(part, books[p])[1]].append(part)
        books = [[[sum(xs) // len(xs) for xs in zip(*own)] if own else entry for own, entry in zip(h, book)] for h, book in zip(held, books)]
    found = {i: [nearest(part, book) for part, book in zip(cut(v), books)] for i, v in whole}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for _, e in parts), sum(d for d, _ in parts)) for i, parts in found.items()}, digest


def test_codes_equal_plain_comparison(spark, sf001):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).orderBy("vec_id").collect()
    codes, digest = plain_codes([(r.vec_id, r.embedding) for r in vectors])
    labels = {r.vec_id: r.label for r in vectors}
    errors = {}
    for i, (_, error) in codes.items():
        errors[labels[i]] = errors.get(labels[i], 0) + error
    rows = vector_codes_job(spark, sf001).collect()
    assert {tuple(r) for r in rows} == {(i, code, error, errors[labels[i]], digest) for i, (code, error) in codes.items()}
    assert len(rows) == len(vectors)


def test_odd_vectors(spark, odd):
    draw = random.Random(1)
    row = lambda: [draw.uniform(-1, 1) for _ in range(8)]
    same = row()
    vectors = [(1, same, "x"), (2, same, "y"), (2, same, None), (3, None, "x"), (4, [], "x"), (5, [float("nan")] * 8, "x"), (6, [None] * 8, "x"), (7, [1.0], "x"), (8, [float("-inf")] * 8, "x"), (9, [0.0] * 8, "x")]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, code_of string")
    whole = whole_vectors(frame, ["code_of"])
    coded = encode_vectors(whole, fit_codebooks(whole)).collect()
    assert sorted(r.vec_id for r in coded) == [1, 2, 2, 9] and all(r.error == 0 for r in coded)
    assert len({r.code for r in coded if r.vec_id < 9}) == 1
    assert fit_codebooks(whole.limit(0)) is None
    with pytest.raises(Exception, match="not below"):
        whole_vectors(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>")).collect()
    usable = whole_vectors(spark.read.parquet(os.path.join(odd, "embeddings.parquet"))).count()
    assert vector_codes_job(spark, odd).count() == usable
