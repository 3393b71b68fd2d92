import numpy as np

from animelake.llm.vector_search import best_cells, search


def test_cells_come_by_falling_sum():
    draw = np.random.default_rng(0)
    left, right, sizes = draw.normal(size=7), draw.normal(size=5), draw.integers(0, 3, 35)
    wanted = [c for c in np.argsort(-(left[:, None] + right).ravel()) if sizes[c]]
    assert best_cells(left, right, sizes, 10**6) == wanted


def test_recall_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(600, 8)))]
    rows[0] = (0, [3 * x for x in rows[0][1]])  # long enough to be its copies' nearest
    rows += [(600 + i, rows[0][1]) for i in range(60)]
    odd = [(900, None), (901, [0.0] * 8), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8), (904, []), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in search(vectors, vectors.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i, _ in rows if i % 20 == 0}
    hits = 0
    for query, got in found.items():
        scores = sorted((-float(np.dot(v, rows[query][1])), i) for i, v in rows if i != query)
        hits += len({i for i, _ in got} & {i for _, i in scores[:5]})
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[640]] == [0, 600, 601, 602, 603]
    assert search(vectors.where("vec_id > 899"), vectors, k=5).count() == 0
