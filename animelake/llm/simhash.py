"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in at most ``max_bits`` bits are linked, and a document's class is
the smallest id that links reach.

Candidates come from covering hashing.  Each bit position is given a non-zero
vector of ``max_bits + 1`` bits, and each non-zero vector ``v`` makes one table,
whose mask holds the positions with an odd inner product with ``v``.  The
vectors of up to ``max_bits`` differing positions never span the whole space,
so some ``v`` is orthogonal to all of them: its mask skips every differing bit
and the pair shares that table's key.  No link can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from animelake.llm.components import connected_components
from animelake.llm.storage import read_documents, stored

BITS = 64
SEED = 42
#: Words of a text that are hashed at a time, which bounds the memory a long text takes.
WORDS_AT_ONCE = 1 << 16

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned fingerprint of a text: bit i is set if over half of its shingle hashes have it.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text shorter than a shingle counts as one; null texts and
    texts without words have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, seen = len(words) - size + 1, np.zeros((8, 256))
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, WORDS_AT_ONCE):
        part = words[start : min(start + WORDS_AT_ONCE, total) + size - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.array([digest(s, SEED) for s in joined], dtype="<u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            seen[k] += np.bincount(hashes[:, k], minlength=256)
    return int(np.packbits(2 * (seen @ _BYTE_BITS).ravel() > total, bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(marked, "doc_id long, bits long")


def covering_masks(max_bits: int) -> list[int]:
    """Masks such that any two fingerprints within ``max_bits`` agree under at least one of them, as signed longs."""
    vectors = (1 << (max_bits + 1)) - 1
    given = [i % vectors + 1 for i in range(BITS)]
    masks = [sum(1 << i for i in range(BITS) if (given[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints in ``bits`` within ``max_bits`` (0 to 2) of each other.

    A bucket of two is compared directly.  Larger buckets, which a group of
    near copies fills, are not expanded into pairs: each of their fingerprints
    is listed under itself and its 64 one-bit neighbours.  Two fingerprints
    share an entry exactly if they are within two bits (within one, if the
    entry is one of them), and an entry has at most 65 members, so linking
    each member to one of its entry keeps every connection.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits is 0, 1 or 2")
    tables = F.array(*(F.struct(F.lit(t).alias("t"), F.lit(m).alias("mask")) for t, m in enumerate(covering_masks(max_bits))))
    keyed = prints.select("bits", F.explode(tables).alias("m")).select("bits", "m.t", F.col("bits").bitwiseAND(F.col("m.mask")).alias("key"))
    buckets = keyed.groupBy("t", "key").agg(F.count("*").alias("n"), F.min("bits").alias("a"), F.max("bits").alias("b")).where("n > 1")
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    crowded = keyed.join(buckets.where("n > 2").select("t", "key"), ["t", "key"], "left_semi").select("bits").distinct()
    flips = F.array(F.lit(0), *(F.lit((1 << i) - (1 << BITS) * (i == BITS - 1)) for i in range(BITS)))
    entries = crowded.select("bits", F.explode(flips).alias("flip")).select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("entry"))
    members = Window.partitionBy("entry")
    centre = F.min("bits") if max_bits == 2 else F.max(F.when(F.col("bits") == F.col("entry"), F.col("bits")))
    near = entries.withColumn("a", centre.over(members)).where("a != bits").select("a", F.col("bits").alias("b"))
    return pairs.union(near.distinct()) if max_bits else pairs


def simhash_classes(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach.  Texts
    without words share fingerprint 0 and are linked like others.  Rows with a
    null or repeated id each keep their row; a class with null ids only has a
    null ``component_id``.  Other columns of ``docs`` are not read.
    """
    prints = stored(document_fingerprints(docs, shingle), "simhash")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_fingerprints(nodes.select("bits"), max_bits), "a", "b")
    rooted = nodes.join(linked.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("component", "bits"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.select("bits", "root").join(least, "root").select("bits", "component_id")
    return prints.join(classes, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each class, that with the smallest id; all columns stay.

    Rows with a null id are kept, and rows that repeat an id share its fate.
    """
    classes = simhash_classes(docs, shingle, max_bits)
    copies = classes.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def simhash_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: three-word shingles, at most two differing bits."""
    return simhash_classes(read_documents(spark, folder), shingle=3, max_bits=2)
