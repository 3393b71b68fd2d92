"""The k items most like a given one by the labels they share, exactly, without pairing all that share a common label.

Similarity is the number of shared labels divided by the number of labels that
at least one of the two has.  Items with the same labels are equally similar to
everything, so distinct label sets are compared, each with its ``k + 1`` smallest
ids.

The search lowers a threshold step by step.  All sets at or above the threshold
that matter are found, so a set with ``k`` others there is answered and leaves
the search; the last step, for those still open, takes any shared label.

The first steps meet through the labels that two sets share: each set is listed
under every part of it that is large enough for the threshold.  All sets of one
size under one part are at least equally similar to whoever has that part, so
each list ends after ``k + 1`` sets, and work grows with the sets, not with the
pairs.

Sets of more than ``LISTED`` labels have too many parts, and low thresholds take
small parts that most sets have.  There, sets are compared in pairs.  Two of them
can only reach the threshold if they share one of their rarest labels: of ``n``
labels, the ``n - ceil(threshold * n) + 1`` rarest.  Only those are indexed, so a
common label brings together the few sets in which it is among the rarest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from animelake.operators.ranking import top_n_per_group
from animelake.sources.tables import written_once

#: Thresholds of the steps as (numerator, denominator); the last one is met by any shared label.
THRESHOLDS = [(2, 3), (1, 2), (1, 4), (0, 1)]
#: How many of the steps list sets under their parts, and the most labels of a set that is listed.
LISTING_STEPS, LISTED = 2, 12
#: Sets whose parts are formed at a time.
SETS_AT_ONCE = 500


def _rarest(numerator: int, denominator: int) -> Column:
    """The labels of a set of which it must share one to reach the threshold."""
    n = F.size("labels")
    length = F.floor(n * (denominator - numerator) / denominator).cast("int") + 1
    return F.slice("labels", 1, F.least(n, length))


def part_sums(values: np.ndarray) -> np.ndarray:
    """For each row, the sums of all its parts, in the same order for all rows of a length; long sums wrap around."""
    sums = np.zeros((len(values), 1), np.int64)
    for k in range(values.shape[1]):
        sums = np.concatenate([sums, sums + values[:, k : k + 1]], axis=1)
    return sums


def _parts(sets: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """``set_id``, ``size``, ``shared`` and the 128-bit hash (``part``, ``check``) of each part that is large enough to reach the threshold."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), pc.list_value_length(batch.column(1)).to_numpy()
            hashes = [batch.column(k).flatten().to_numpy() for k in (1, 2)]
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                shared = part_sums(np.ones((1, size), np.int64))[0]
                large = np.flatnonzero(shared >= max(-(-numerator * size // denominator), 1))
                same = np.flatnonzero(sizes == size)
                for rows in np.split(same, range(SETS_AT_ONCE, len(same), SETS_AT_ONCE)):
                    places = starts[rows, None] + np.arange(size)
                    columns = [np.repeat(ids[rows], len(large)), np.full(len(rows) * len(large), size, np.int32)]
                    columns += [np.tile(shared[large].astype(np.int32), len(rows)), *(part_sums(h[places])[:, large].ravel() for h in hashes)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["set_id", "size", "shared", "part", "check"])

    first = F.transform("labels", lambda label: F.xxhash64(label))
    second = F.transform("labels", lambda label: F.xxhash64(label, F.lit(1)))
    return sets.select("set_id", first.alias("first"), second.alias("second")).mapInArrow(cut, "set_id long, size int, shared int, part long, check long")


def _listed(asking: DataFrame, sets: DataFrame, numerator: int, denominator: int, k: int) -> DataFrame:
    """(asked, ids, similarity) of the ``k`` nearest sets, and some others, at or above the threshold for each set of ``asking``."""
    own = _parts(asking, numerator, denominator).select(F.col("set_id").alias("asked"), F.col("size").alias("own"), "shared", "part", "check")
    own = written_once(own, "asked-parts")
    parts = _parts(sets, numerator, denominator).drop("shared").join(own.select("part", "check").distinct(), ["part", "check"], "left_semi")
    parts = parts.join(sets.select("set_id", F.col("ids")[0].alias("first")), "set_id")
    group = ["part", "check", "size"]
    lists = top_n_per_group(parts, group, [F.col("first"), F.col("set_id")], k).groupBy(*group).agg(F.collect_list("set_id").alias("listed"))
    similarity = F.col("shared") / (F.col("own") + F.col("size") - F.col("shared"))
    reached = F.col("shared") * denominator >= (F.col("own") + F.col("size") - F.col("shared")) * numerator
    met = own.join(lists, ["part", "check"]).where(reached).select("asked", similarity.alias("similarity"), "listed")
    # A full list answers a set, so shorter ones only count if they are as similar.
    full = F.max(F.when(F.size("listed") == k, F.col("similarity"))).over(Window.partitionBy("asked"))
    met = met.withColumn("full", full).where("full is null or similarity >= full")
    near = met.select("asked", "similarity", F.explode("listed").alias("set_id")).groupBy("asked", "set_id").agg(F.max("similarity").alias("similarity"))
    return near.join(sets.select("set_id", "ids"), "set_id").select("asked", "ids", "similarity")


def _sets_with_ids(items: DataFrame, ids: int) -> DataFrame:
    """Distinct label sets: ``set_id``, ``key`` (the labels), ``ids`` (the smallest of its items) and ``labels``, numbers that rise with how common a label is."""
    smallest = top_n_per_group(items, "key", [F.col("id")], ids).groupBy("key").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    sets = written_once(smallest.withColumn("set_id", F.monotonically_increasing_id()), "label-sets")
    entries = sets.select("set_id", F.explode("key").alias("label"))
    by_rarity = entries.groupBy("label").agg(F.count("*").alias("sets")).orderBy("sets", "label")
    numbers = written_once(by_rarity.select("label", F.monotonically_increasing_id().alias("number")), "label-numbers")
    numbered = entries.join(numbers, "label").groupBy("set_id").agg(F.array_sort(F.collect_list("number")).alias("labels"))
    return written_once(sets.join(numbered, "set_id"), "numbered-label-sets")


def _similar(asking: DataFrame, sets: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """(asked, ids, similarity) of all sets at or above the threshold for each set of ``asking``."""
    rarest = _rarest(numerator, denominator)
    own = asking.select(F.col("set_id").alias("asked"), F.col("labels").alias("own"), F.posexplode(rarest).alias("own_at", "label"))
    # Few small rows take long to compare, so they are dealt over all cores.
    dealt = sets.repartition(sets.sparkSession.sparkContext.defaultParallelism, "set_id")
    other = dealt.select("ids", "labels", F.posexplode(rarest).alias("at", "label"))
    sizes = F.size("own") + F.size("labels")

    def reached(shared: Column) -> Column:
        return shared * denominator >= (sizes - shared) * numerator

    # If this is the rarest label that both have, they share at most it and what follows it in either.
    at_most = F.least(F.size("own") - F.col("own_at"), F.size("labels") - F.col("at"))
    pairs = own.join(other, "label").where(reached(at_most)).withColumn("both", F.array_intersect("own", "labels"))
    # A pair that meets at several labels counts at the first.
    shared = F.size("both")
    pairs = pairs.where((F.col("both")[0] == F.col("label")) & reached(shared))
    return pairs.select("asked", "ids", (shared / (sizes - shared)).alias("similarity"))


def _nearest(asking: DataFrame, sets: DataFrame, step: int, k: int) -> DataFrame:
    """(asked, ids, similarity) of at least the ``k`` nearest sets at or above the threshold of a step."""
    threshold = THRESHOLDS[step]
    if step >= LISTING_STEPS:
        return _similar(asking, sets, *threshold)
    short = F.size("labels") <= LISTED
    found = [_listed(asking.where(short), sets.where(short), *threshold, k)]
    if not sets.where(~short).isEmpty():
        found += [_similar(asking.where(short), sets.where(~short), *threshold), _similar(asking.where(~short), sets, *threshold)]
    return reduce(DataFrame.union, found)


def most_similar(items: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(id, position, related_id, similarity): the ``k`` items nearest to each asked one, equal ones by rising id.

    ``items`` has a unique ``id`` and ``labels``, an array without repeats; ``asked``
    has ``id``.  Items without labels have no similarity to any other, and an
    asked id that is null, unknown or without labels gives no rows.
    """
    labelled = items.where(F.size("labels") > 0).select("id", F.array_sort("labels").alias("key"))
    sets = _sets_with_ids(labelled, k + 1)
    wanted = labelled.join(asked.select("id").distinct(), "id").join(sets.select("set_id", "key"), "key")
    wanted = written_once(wanted.select("id", "set_id"), "asked-items")
    asking = written_once(sets.join(wanted.select("set_id").distinct(), "set_id"), "asked-sets")
    full = F.size("ids") > k
    best = [asking.where(full).select(F.col("set_id").alias("asked"), F.explode("ids").alias("related_id"), F.lit(1.0).alias("similarity"))]
    asking = asking.where(~full)
    for step in range(len(THRESHOLDS)):
        found = _nearest(asking, sets, step, k + 1).withColumn("related_id", F.explode("ids"))
        nearest = top_n_per_group(found, "asked", [F.col("similarity").desc(), F.col("related_id")], k + 1)
        nearest = written_once(nearest.select("asked", "related_id", "similarity"), "similar-sets")
        if step == len(THRESHOLDS) - 1:
            best.append(nearest)
            break
        answered = nearest.groupBy("asked").agg(F.count("*").alias("found")).where(F.col("found") > k).select("asked")
        best.append(nearest.join(answered, "asked"))
        asking = written_once(asking.join(answered, F.col("set_id") == F.col("asked"), "left_anti"), "open-sets")
        if asking.isEmpty():
            break
    nearest = best[0]
    for more in best[1:]:
        nearest = nearest.unionByName(more)
    others = wanted.join(nearest, F.col("set_id") == F.col("asked")).where(F.col("id") != F.col("related_id"))
    ranked = top_n_per_group(others, "id", [F.col("similarity").desc(), F.col("related_id")], k, "position")
    return ranked.select("id", "position", "related_id", "similarity")
