"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves and each half is quantised by its own centroids,
so ``k`` centroids a half make ``k * k`` cells.  For a query, the inner products
of its halves with the centroids rank both lists; a heap then walks through the
pairs by falling sum, the cells most likely to hold near vectors first, until
those seen hold enough entries for the recall asked for.  The entries are reranked by the inner product
with the original vectors.

The centroids are fitted on a bounded sample; every vector is indexed.  Cells
are grouped into shards of about ``shard_rows`` vectors, a larger cell is split,
and a query's row goes only to the shards it probes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from animelake.llm.storage import stored
from animelake.session import table_path

Array = np.ndarray

#: Queries that are compared with a shard at a time, which bounds the memory for their scores.
QUERIES_AT_ONCE = 32


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be searched.

    Left out are null, empty and zero vectors and those with a null, infinite
    or not-a-number component.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull())


def centroids(points: Array, k: int, rounds: int = 12) -> Array:
    """K-means centres of ``points``, at most ``k``, started from evenly spaced rows."""
    centres = np.unique(points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = _closest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, weights=points[:, j], minlength=len(centres)) for j in range(points.shape[1])], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _closest(points: Array, centres: Array) -> Array:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def needed_share(points: Array, half: int, first: Array, second: Array, near: float, recall: float) -> float:
    """The share of all entries to compare so that queries find ``recall`` of their nearest.

    Measured by brute force on the sample: for up to 256 of its rows, how far
    down the order of cells their ``near`` nearest rows are.
    """
    queries, k = points[:256], int(np.clip(round(near), 1, len(points) - 1))
    exact = queries @ points.T
    exact[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    nearest = np.argpartition(-exact, k - 1, axis=1)[:, :k]
    by_cell = (queries[:, :half] @ first.T)[:, _closest(points[:, :half], first)]
    by_cell = by_cell + (queries[:, half:] @ second.T)[:, _closest(points[:, half:], second)]
    depth = np.stack([np.searchsorted(np.sort(-row), -row[own], side="right") for row, own in zip(by_cell, nearest)])
    return float(np.quantile(depth, recall)) / len(points)


def best_cells(left: Array, right: Array, sizes: Array, wanted: int) -> list[int]:
    """Occupied cells by falling ``left[i] + right[j]`` until they hold ``wanted`` entries.

    A pair enters the heap once its predecessors in both lists were taken, so
    the heap never holds more pairs than there are centroids in a half.
    """
    by_left, by_right = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, reached, cells, held = [(-(left[by_left[0]] + right[by_right[0]]), 0, 0)], [0] * (len(left) + 1), [], 0
    reached[0] = 1
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_left[i]) * len(right) + int(by_right[j])
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (-(left[by_left[i + 1]] + right[by_right[0]]), i + 1, 0))
        if j + 1 < len(right):
            heapq.heappush(heap, (-(left[by_left[i]] + right[by_right[j + 1]]), i, j + 1))
    return cells


def _compare(probes: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best entries of one shard for each query, among the cells that it probes.

    Each cell is multiplied with all queries of a block that probe it.  What may
    be among the best is then scored again row by row, so that equal vectors
    get equal scores.
    """
    out = [pd.DataFrame({"query": [], "vec_id": [], "score": []}).astype({"query": "int64", "vec_id": "int64"})]
    if len(entries):
        entries = entries.sort_values(["cell", "vec_id"])
        ids, rows = entries["vec_id"].to_numpy(), np.stack(entries["embedding"])
        cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(ids))
        for first in range(0, len(probes), QUERIES_AT_ONCE):
            block = probes.iloc[first : first + QUERIES_AT_ONCE]
            names, vectors = block["query"].to_numpy(), np.stack(block["embedding"])
            probing = np.stack([np.isin(cells, wanted) for wanted in block["cells"]])
            rough = np.full((len(block), len(ids)), -np.inf)
            for cell, (start, end) in enumerate(zip(starts, ends)):
                asking = np.flatnonzero(probing[:, cell])
                rough[asking, start:end] = vectors[asking] @ rows[start:end].T
            seen = rough > -np.inf
            least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(block), -np.inf)
            slack = 1e-9 * np.abs(np.where(seen, rough, 0)).max(axis=1)
            query, near = np.nonzero(seen & (rough >= (least - slack)[:, None]))
            scores = (rows[near] * vectors[query]).sum(axis=1)
            order = np.lexsort((ids[near], -scores, query))
            query, near, scores = query[order], near[order], scores[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            out.append(pd.DataFrame({"query": names[query][best], "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(out)


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = 20_000,
    cell_rows: int = 64,
    shard_rows: int = 5_000,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``; a query is never its own
    neighbour.  Ties go to the smaller id.  A query is compared with as many
    entries as ``recall`` takes on the sample, and ``cell_rows`` sets how many centroids there are:
    enough for cells of about that many entries, 256 a half at most.

    Equal vectors are searched once: of a group of copies only the ``k + 1``
    smallest ids can ever be among the nearest, so only those are indexed.
    Vectors of another length than the sample's are left out, and no usable
    vectors or queries give an empty result.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = stored(usable_vectors(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "vectors")
    asked = stored(usable_vectors(queries).withColumn("query", F.xxhash64("embedding")), "queries")
    total = entries.count()
    sample = entries.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return spark.createDataFrame([], schema)
    lengths = [len(r.embedding) for r in sample]
    width = max(sorted(set(lengths)), key=lengths.count)
    points, half = np.array([r.embedding for r in sample if len(r.embedding) == width]), (width + 1) // 2
    per_half = int(np.clip(np.sqrt(total / cell_rows), 1, 256))
    first, second = centroids(points[:, :half], per_half), centroids(points[:, half:], per_half) if width > 1 else np.zeros((1, 0))
    share = needed_share(points, half, first, second, k * len(points) / total, recall) if len(points) > 1 else 1.0
    candidates = max(10 * k, int(np.ceil(share * total)))

    def in_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                rows = np.stack(frame["embedding"])
                yield frame.assign(cell=_closest(rows[:, :half], first) * len(second) + _closest(rows[:, half:], second))

    fitting = F.size("embedding") == width
    placed = stored(entries.where(fitting).select("vec_id", "embedding").mapInPandas(in_cells, "vec_id long, embedding array<double>, cell long"), "cells")
    sizes = np.zeros(len(first) * len(second), dtype=np.int64)  # at most 256 * 256 cells
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    shard_of = (np.cumsum(sizes) - sizes) // shard_rows
    parts_of = np.maximum(1, -(-sizes // shard_rows))

    def probed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for query, vector in zip(frame["query"], frame["embedding"]):
                cells = np.sort(best_cells(first @ vector[:half], second @ vector[half:], sizes, candidates))
                for shard in np.unique(shard_of[cells]):
                    own = cells[shard_of[cells] == shard]
                    out += [(query, vector, shard, part, own[parts_of[own] > part]) for part in range(parts_of[own].max())]
            yield pd.DataFrame(out, columns=["query", "embedding", "shard", "part", "cells"])

    distinct = asked.where(fitting).select("query", "embedding").dropDuplicates(["query"])
    # Few small rows take long to answer, so they are dealt over all cores.
    distinct = distinct.repartition(spark.sparkContext.defaultParallelism)
    probes = stored(distinct.mapInPandas(probed, "query long, embedding array<double>, shard long, part long, cells array<long>"), "probes")
    # A shard that very many queries probe is copied, and each copy answers a share of them.
    shares = probes.groupBy("shard", "part").agg(F.ceil(F.count("*") / shard_rows).alias("shares"))
    used = np.flatnonzero(sizes)
    shards = spark.createDataFrame(pd.DataFrame({"cell": used, "shard": shard_of[used], "parts": parts_of[used]}))
    listed = placed.join(F.broadcast(shards), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    listed = listed.join(shares, ["shard", "part"]).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    dealt = probes.join(shares, ["shard", "part"]).withColumn("share", F.pmod("query", "shares"))
    place = ["shard", "part", "share"]
    found = dealt.groupBy(*place).cogroup(listed.select(*place, "cell", "vec_id", "embedding").groupBy(*place))
    found = found.applyInPandas(lambda a, b: _compare(a, b, k + 1), "query long, vec_id long, score double")
    by_score = (F.col("score").desc(), F.col("vec_id"))
    best = found.withColumn("at", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).where(F.col("at") <= k + 1)
    answers = asked.select(F.col("vec_id").alias("query_id"), "query").join(best, "query").where("vec_id != query_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embeddings table, by inner product."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return search(vectors, vectors.where("vec_id % 20 = 0"), k=20)
