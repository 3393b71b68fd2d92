"""A Merkle manifest of a document table, and proofs that received documents are those it lists.

Each document is a leaf: the hash of its fields.  The leaves of a language form
a tree by rising ``doc_id``, in which two neighbouring nodes are hashed into one
above them, and the languages' roots form a tree of the same kind.  Its root
stands for the whole table.

Documents are checked in blocks of neighbouring leaves.  One proof for each
document would fetch the same upper nodes again and again.  Instead, each block
lists the fewest nodes that its leaves do not give themselves, all blocks fetch
theirs in one join, and a block derives the nodes that its documents share and
writes out each document's own proof from them (an octopus multiproof).

A language may hold most of the table: leaves are ordered by range partitioning
and numbered by partition, and no task holds more than one block.  Only one
small row for each language and partition passes through one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from animelake.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A block holds 2 ** LEVELS neighbouring nodes, unless told otherwise, and gives the nodes of that many levels above them.
LEVELS = 12
#: The number under which the tree of the languages' roots is kept; languages count from 0.
TOP = -1
NODES = "tree long, level int, place long, width long, digest string"

Layer = dict[int, str]


def joined_hash(digests: Iterable[str]) -> str:
    """The node above neighbouring nodes: SHA-256 of their digests in hexadecimal, one after the other."""
    return sha256("".join(digests).encode()).hexdigest()


def leaf_hash(fields: Iterable[Column]) -> Column:
    """SHA-256 of fields, each written as its length in bytes, a colon and its value; a null field as a hyphen."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def missing_nodes(places: Iterable[int], width: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``places``, lead to the root of ``width`` leaves."""
    held, level, missing = np.unique(np.asarray(places)), 0, []
    while width > 1:
        beside = held ^ 1
        missing += [(level, int(place)) for place in np.setdiff1d(beside[beside < width], held)]
        held, level, width = np.unique(held >> 1), level + 1, (width + 1) // 2
    return missing


def derived_layers(leaves: Layer, width: int, fetched: Mapping[tuple[int, int], str]) -> list[Layer]:
    """The nodes by place on each level from ``leaves`` up to the root, ``fetched`` ones included."""
    layers = [dict(leaves)]
    for (level, place), digest in sorted(fetched.items()):
        while len(layers) <= level:
            layers.append({})
        layers[level][place] = digest
    level = 0
    while width > 1:
        if len(layers) == level + 1:
            layers.append({})
        for place in {place >> 1 for place in layers[level]}:
            layers[level + 1][place] = joined_hash(layers[level].get(p, "") for p in (2 * place, 2 * place + 1))
        level, width = level + 1, (width + 1) // 2
    return layers


def folded(digest: str, place: int, layers: list[Layer]) -> str:
    """The root that follows from ``digest`` at a leaf's ``place`` and the nodes beside its way up."""
    for layer in layers[:-1]:
        beside = layer.get(place ^ 1, "")
        digest, place = joined_hash((beside, digest) if place & 1 else (digest, beside)), place >> 1
    return digest


@dataclass
class Manifest:
    """``leaves``: doc_id, leaf, received, tree, place, width (leaves of the tree) and trees.
    ``nodes``: every node of all trees, with the number of nodes on its level."""

    leaves: DataFrame
    nodes: DataFrame


def placed_leaves(docs: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """The leaves of documents with the number of their tree and their place in it."""
    own = leaf_hash(F.col(f) for f in FIELDS)
    changed = F.lit(False)
    for field, column in received.items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(column))
    other = F.when(changed, leaf_hash(F.col(received.get(f, f)) for f in FIELDS))
    hashed = docs.select(F.col("lang").cast("string"), F.col("doc_id").cast("long"), own.alias("leaf"), other.alias("other"))
    hashed = stored(hashed.select("lang", "doc_id", "leaf", F.coalesce("other", "leaf").alias("received")), "manifest-hashes")
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("received")]
    # The id is the partition's number, then the row's number within the partition.
    numbered = hashed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    numbered = stored(numbered, "manifest-order").withColumn("part", F.shiftright("at", 33))
    runs = numbered.groupBy("part", F.col("lang").alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("part").alias("run"),
        "of",
        "first",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy("of")).alias("width"),
        (F.dense_rank().over(Window.orderBy(F.col("of").asc_nulls_first())) - 1).cast("long").alias("tree"),
    )
    runs = stored(runs.withColumn("trees", F.max("tree").over(Window.partitionBy()) + 1), "manifest-runs")
    placed = numbered.join(runs, (F.col("part") == F.col("run")) & F.col("lang").eqNullSafe(F.col("of")))
    place = F.col("at") - F.col("first") + F.col("before")
    return stored(placed.select("doc_id", "leaf", "received", "tree", place.alias("place"), "width", "trees"), "manifest-leaves")


def _nodes_above(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The nodes above one block of neighbours, up to ``levels`` levels or the root."""
    block = block.sort_values("place")
    tree, level, place, width = (int(block[c].iloc[0]) for c in ("tree", "level", "place", "width"))
    digests, rows = block["digest"].tolist(), []
    for _ in range(levels):
        if width == 1:
            break
        digests = [joined_hash(digests[i : i + 2]) for i in range(0, len(digests), 2)]
        level, place, width = level + 1, place >> 1, (width + 1) // 2
        rows += [(tree, level, place + i, width, digest) for i, digest in enumerate(digests)]
    return pd.DataFrame(rows, columns=["tree", "level", "place", "width", "digest"])


def grown_trees(leaves: DataFrame, levels: int) -> DataFrame:
    """All nodes of trees whose leaves have the columns of ``NODES`` at level 0."""
    nodes = lowest = leaves
    widest, level = leaves.agg(F.max("width")).first()[0] or 0, 0
    while widest > 1:
        above = lowest.groupBy("tree", F.shiftright("place", levels)).applyInPandas(lambda block: _nodes_above(block, levels), NODES)
        above = stored(above, "manifest-nodes")
        level, widest = level + levels, -(-widest // 2**levels)
        nodes, lowest = nodes.unionByName(above), above.where(F.col("level") == level)
    return nodes


def build_manifest(docs: DataFrame, received: Mapping[str, str] | None = None, levels: int = LEVELS) -> Manifest:
    """The manifest of ``docs``, which has the columns of ``FIELDS``; other columns play no part.

    ``received`` names, for fields of a received copy that stand beside the
    recorded ones, the columns that hold them.  Null ids and languages come
    first in the order; repeated rows are leaves of their own.
    """
    leaves = placed_leaves(docs, received or {})
    level = F.lit(0).alias("level")
    nodes = grown_trees(leaves.select("tree", level, "place", "width", F.col("leaf").alias("digest")), levels)
    trees = leaves.select(F.col("tree").alias("place"), F.col("trees").alias("width")).distinct()
    roots = nodes.where("width = 1").select(F.col("tree").alias("place"), "digest").join(trees, "place")
    top = grown_trees(stored(roots.select(F.lit(TOP).cast("long").alias("tree"), level, "place", "width", "digest"), "manifest-roots"), levels)
    return Manifest(leaves, nodes.unionByName(top))


def _wanted_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """What one block of documents must fetch: the nodes that it lacks, in its tree and the top one, and the table's root."""
    tree, group, width, trees = (int(block[c].iloc[0]) for c in ("tree", "block", "width", "trees"))
    rows = [(tree, group, tree, *node) for node in missing_nodes(block["place"], width)]
    rows += [(tree, group, TOP, *node) for node in missing_nodes([tree], trees)]
    rows.append((tree, group, TOP, (trees - 1).bit_length(), 0))
    return pd.DataFrame(rows, columns=["tree", "block", "of", "level", "place"]).drop_duplicates()


def _checked(documents: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """The proofs of one block's documents, from the nodes fetched for it."""
    tree, width, trees = (int(documents[c].iloc[0]) for c in ("tree", "width", "trees"))
    nodes: dict[bool, dict[tuple[int, int], str]] = {True: {}, False: {}}
    for of, level, place, digest in zip(fetched["of"], fetched["level"], fetched["place"], fetched["digest"]):
        nodes[of == TOP][level, place] = digest
    root = nodes[True].pop(((trees - 1).bit_length(), 0))
    layers = derived_layers(dict(zip(documents["place"], documents["leaf"])), width, nodes[False])
    subroot = layers[-1][0]
    upper = derived_layers({tree: subroot}, trees, nodes[True])
    proofs = {0: "".join(layer.get((tree >> level) ^ 1, "") for level, layer in enumerate(upper[:-1]))}
    for layer in reversed(layers[:-1]):
        proofs = {place: layer.get(place ^ 1, "") + proofs[place >> 1] for place in layer}
    ends = [
        upper[-1][0] if leaf == received else folded(folded(received, place, layers), tree, upper)
        for leaf, received, place in zip(documents["leaf"], documents["received"], documents["place"])
    ]
    return pd.DataFrame({
        "doc_id": documents["doc_id"],
        "leaf": documents["leaf"],
        "subroot": subroot,
        "root": root,
        "proof_sha256": [joined_hash([proofs[place]]) for place in documents["place"]],
        "folded_root": ends,
        "verified": [end == root for end in ends],
    })


def check_documents(documents: DataFrame, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Prove received documents against a manifest's ``nodes``.

    ``documents`` are all or some rows of the manifest's ``leaves``.  Returns for
    each its ``leaf``, the root of its language (``subroot``) and of the table
    (``root``), the hash of its proof's nodes from the leaf to the root, the root
    that follows from the received document (``folded_root``), and whether the two
    roots agree (``verified``).
    """
    # As text, since pandas would turn whole numbers beside nulls into floating-point ones.
    blocks = documents.withColumn("doc_id", F.col("doc_id").cast("string")).withColumn("block", F.shiftright("place", levels))
    wanted = blocks.select("tree", "block", "place", "width", "trees").groupBy("tree", "block")
    wanted = wanted.applyInPandas(_wanted_nodes, "tree long, block long, of long, level int, place long")
    held = nodes.select(F.col("tree").alias("of"), "level", "place", "digest")
    fetched = wanted.join(held, ["of", "level", "place"]).groupBy("tree", "block")
    schema = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    checked = blocks.groupBy("tree", "block").cogroup(fetched).applyInPandas(_checked, schema)
    return checked.withColumn("doc_id", F.col("doc_id").cast("long"))
