"""Compression of vectors into short codes, exact in whole numbers, with entries found through a GNAT.

Components are scaled and rounded down to whole numbers, vectors are cut into
parts, and each part position has a codebook of a few entries.  A vector's code
names the nearest entry of each part.  As sums, means and distances are whole
numbers, codebooks and codes do not depend on how Spark divides the rows.

The nearest entry is found with a geometric near-neighbour access tree over the
entries.  Each node has split points; every other entry is a child of its
nearest one, and the node stores the least and greatest distance from each
split point to the entries of each child.  Once a row's distance to one split
point is known, the triangle inequality rules out whole children.  A child goes
only if all its entries are strictly farther than the best one so far, with room
for rounding in the square roots; what stays is compared in whole numbers, and
ties go to the lower index.

A round of fitting is one scan: each task adds up its own rows, and only sums
of the codebooks' size reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.llm.storage import stored
from animelake.session import table_path

Array = np.ndarray

#: Greatest size of a scaled component; squared distances then fit 64 bits for parts of up to 8 components and sums for 10**10 rows.
LARGEST = 2**29
#: Room for rounding when distances (square roots of whole numbers) are compared, as a share of them.
ROUNDING = 2.0**-48


def squared_distances(rows: Array, entry: Array) -> Array:
    difference = rows - entry
    return np.einsum("ij,ij->i", difference, difference)


@dataclass
class SplitNode:
    """Split points (indexes of entries), the distance ranges from split point i to child j, and the children."""

    points: list[int]
    least: Array
    greatest: Array
    children: list[SplitNode | None]


def split_tree(entries: Array, members: Sequence[int], fanout: int = 4) -> SplitNode | None:
    """The tree over the ``members`` of ``entries``; split points are chosen far from each other."""
    if not len(members):
        return None
    points, rest = [members[0]], list(members[1:])
    apart = {m: squared_distances(entries[[m]], entries[points[0]])[0] for m in rest}
    while rest and len(points) < fanout:
        points.append(max(rest, key=lambda m: (apart[m], -m)))
        rest.remove(points[-1])
        apart = {m: min(apart[m], squared_distances(entries[[m]], entries[points[-1]])[0]) for m in rest}
    groups: list[list[int]] = [[] for _ in points]
    for m in rest:
        groups[int(np.argmin(squared_distances(entries[points], entries[m])))].append(m)
    families = [entries[[point, *group]] for point, group in zip(points, groups)]
    squared = [[squared_distances(family, entries[point]) for family in families] for point in points]
    least, greatest = (np.sqrt([[end(distances) for distances in row] for row in squared]) for end in (np.min, np.max))
    return SplitNode(points, least, greatest, [split_tree(entries, group, fanout) for group in groups])


def nearest_entries(rows: Array, entries: Array, tree: SplitNode) -> tuple[Array, Array]:
    """For each row the index of the nearest entry, the lowest of equally near ones, and the squared distance."""
    index = np.full(len(rows), len(entries))
    squared = np.full(len(rows), np.iinfo(np.int64).max)

    def visit(node: SplitNode, asking: Array) -> None:
        open_children = np.ones((len(asking), len(node.points)), bool)
        for i, point in enumerate(node.points):
            here = np.flatnonzero(open_children[:, i])
            who = asking[here]
            found = squared_distances(rows[who], entries[point])
            better = (found < squared[who]) | ((found == squared[who]) & (point < index[who]))
            squared[who[better]], index[who[better]] = found[better], point
            away, best = np.sqrt(found)[:, None], np.sqrt(squared[who])[:, None]
            room = ROUNDING * (away + best + node.greatest[i])
            open_children[here] &= (away - best - node.greatest[i] <= room) & (node.least[i] - away - best <= room)
        for j, child in enumerate(node.children):
            if child and open_children[:, j].any():
                visit(child, asking[open_children[:, j]])

    visit(tree, np.arange(len(rows)))
    return index, squared


class Codebooks:
    """One codebook for each part of a vector, with the trees that search them."""

    def __init__(self, books: list[Array]):
        self.books = books
        self.trees = [split_tree(book, range(len(book))) for book in books]
        self.cuts = np.cumsum([0, *(book.shape[1] for book in books)])

    def parts(self, rows: Array) -> Iterator[tuple[Array, Array, Array]]:
        """For each part position: its columns of ``rows``, the nearest entries and the squared distances."""
        for book, tree, start, end in zip(self.books, self.trees, self.cuts, self.cuts[1:]):
            part = rows[:, start:end]
            yield part, *nearest_entries(part, book, tree)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for book in self.books for x in book.ravel().tolist()).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, keep: Sequence[str] = (), scale: int = 4096) -> DataFrame:
    """``vec_id``, the columns named in ``keep`` and ``whole``: the components times ``scale``, rounded down.

    Left out are null and empty vectors and those with a null, infinite or
    not-a-number component.  A component too large for exact distances is an error.
    """
    components = F.col("embedding").cast("array<double>")
    sound = F.coalesce((F.size(components) > 0) & F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    too_large = F.raise_error(F.lit(f"a vector component is not below {LARGEST // scale}")).cast("int")
    whole = F.transform(components, lambda x: F.when(F.abs(x) * scale < LARGEST, F.floor(x * scale).cast("int")).otherwise(too_large))
    return vectors.where(sound).select(F.col("vec_id").cast("long"), *keep, whole.alias("whole"))


def _of_length(whole: DataFrame, length: int) -> DataFrame:
    return whole.where(F.size("whole") == length)


def _rows(column: pa.Array, width: int) -> Array:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def fit_codebooks(whole: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks of the ``whole`` vectors (see :func:`whole_vectors`), or None without any.

    They start as the parts of the vectors with the smallest ids.  In each round
    every entry becomes the mean of the parts nearest to it, rounded down; an
    entry without any stays.  Vectors of another length than the first one's take
    no part.
    """
    by_id = (F.col("vec_id").asc_nulls_last(), "whole")
    smallest = whole.orderBy(*by_id).first()
    if smallest is None:
        return None
    width = len(smallest.whole)
    first = _of_length(whole, width).orderBy(*by_id).limit(entries).collect()
    start = np.array([row.whole for row in first], dtype=np.int64)
    fitted = Codebooks([np.ascontiguousarray(part) for part in np.array_split(start, parts, axis=1)])
    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], books: Codebooks = fitted) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((parts, len(first)), np.int64)
            sums = [np.zeros(book.shape, np.int64) for book in books.books]
            for batch in batches:
                for p, (part, index, _) in enumerate(books.parts(_rows(batch.column(0), width))):
                    counts[p] += np.bincount(index, minlength=len(first))
                    np.add.at(sums[p], index, part)
            flat = np.concatenate([counts.ravel(), *(s.ravel() for s in sums)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "total"])

        added = _of_length(whole, width).select("whole").mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        flat = np.array([row.total for row in sorted(added.collect())], dtype=np.int64)
        counts, sums = flat[: parts * len(first)].reshape(parts, -1), flat[parts * len(first) :]
        books = []
        for book, count in zip(fitted.books, counts):
            total, sums = sums[: book.size].reshape(book.shape), sums[book.size :]
            books.append(np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], book))
        fitted = Codebooks(books)
    return fitted


def encode_vectors(whole: DataFrame, books: Codebooks) -> DataFrame:
    """``whole`` vectors as codes: the vector column gives way to ``code``, two hex digits for each part's entry,
    and ``error``, the squared distance to the entries that the code names.  Other columns stay;
    vectors of another length than the codebooks' are left out."""
    width, kept = int(books.cuts[-1]), [c for c in whole.columns if c != "whole"]
    schema = ", ".join(f"`{c}` {whole.schema[c].dataType.simpleString()}" for c in kept) + ", code string, error long"

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(books.parts(_rows(batch.column(len(kept)), width)))
            digits = np.stack([index for _, index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            step = 2 * len(found)
            codes = [digits[i : i + step] for i in range(0, len(digits), step)]
            errors = np.sum([squared for _, _, squared in found], axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(codes, pa.string()), pa.array(errors, pa.int64())], [*kept, "code", "error"])

    return _of_length(whole, width).select(*kept, "whole").mapInArrow(coded, schema)


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table in codes of eight parts, with each vector's error and that of all vectors with its label."""
    whole = stored(whole_vectors(spark.read.parquet(table_path(folder, "embeddings")), ["label"]), "whole-vectors")
    books = fit_codebooks(whole)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(encode_vectors(whole, books), "vector-codes")
    by_label = stored(coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
