"""Removing lines that appeared before, equal or with one word edited.

Equal lines share a 128-bit hash.  Lines of ``near_words`` words or more also
match if inserting, deleting or replacing one word turns one into the other, as
in notices that differ in a date or a name.  Those pairs come from a deletion
neighbourhood: every line emits hashed keys of all its variants with one word
left out, and lines within one edit share a key.  Members of a key are linked to
its earliest line, never paired with each other, and each link is verified.

Most lines are like no other, so variants are only made for lines that share
half of their words, in place, with a different line.  One edit leaves the first
or the second half as it was, so this skips no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.llm.storage import read_documents, stored

#: Multiplier of the rolling hash over a line's words, its inverse modulo 2**64, and two odd salts.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PLACE, LENGTH = 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9

HOLE, WHOLE, SHORTER = 0, 1, 2


def word_hashes(line: bytes) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in line.split()], dtype=np.uint64)


def half_keys(hashes: np.ndarray) -> list[int]:
    """Keys of a line's halves, cut for its own length and for one word less.

    Two lines within one edit agree in a half when both are cut for the length
    of the shorter one.
    """
    data, n, keys = hashes.tobytes(), len(hashes), []
    for length in (n, n - 1):
        half = length // 2
        keys.append(xxhash.xxh3_64_intdigest(data[: 8 * half], 2 * length))
        keys.append(xxhash.xxh3_64_intdigest(data[8 * (n - length + half) :], 2 * length + 1))
    return keys


def variant_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line's variants and their kinds.

    ``HOLE`` leaves a gap in place of one word and meets lines with another word
    there; ``SHORTER`` closes the gap and meets the ``WHOLE`` line it becomes.
    """
    n = len(hashes)
    with np.errstate(over="ignore"):
        powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, BASE, np.uint64))]) if n > 1 else np.ones(1, np.uint64)
        terms = hashes * powers
        upto, place = np.cumsum(terms), np.arange(1, n + 1, dtype=np.uint64)
        whole = upto[-1]
        holes = (whole - terms) ^ (place * np.uint64(PLACE)) ^ np.uint64(n * LENGTH % (1 << 64))
        shorter = (upto - terms + (whole - upto) * np.uint64(INVERSE)) ^ np.uint64((n - 1) * LENGTH % (1 << 64))
    keys = np.concatenate([holes, shorter, np.array([int(whole) ^ (n * LENGTH % (1 << 64))], np.uint64)])
    return keys.view(np.int64), np.repeat(np.array([HOLE, SHORTER, WHOLE], np.int32), [n, n, 1])


def within_one_word(a: str, b: str) -> bool:
    """Whether at most one word has to be inserted, deleted or replaced to turn ``a`` into ``b``."""
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _lines(docs: DataFrame, near_words: int) -> DataFrame:
    """Every line with a word: ``doc_id``, ``line`` (from 0), ``hash``, and ``halves`` of the longer ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for number, line in enumerate(text.as_py().split(b"\n")):
                    words = line.split()
                    if words:
                        long = len(words) >= near_words
                        rows.append((doc_id, number, xxhash.xxh3_128_digest(b" ".join(words)), half_keys(word_hashes(line)) if long else []))
            columns = list(zip(*rows)) or [[]] * 4
            halves = pa.array([np.array(k, np.uint64).view(np.int64) for k in columns[3]], pa.list_(pa.int64()))
            kinds = (pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds)), halves], ["doc_id", "line", "hash", "halves"])

    return _texts(docs).mapInArrow(cut, "doc_id long, line int, hash binary, halves array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.where("doc_id is not null and text is not null")


def _variants(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The variant keys of chosen lines; the row of the whole line carries its words."""
    chosen = lines.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, numbers in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                cut, out = text.as_py().split(b"\n"), []
                for number in numbers.as_py():
                    keys, kinds = variant_keys(word_hashes(cut[number]))
                    words = np.full(len(keys), None, object)
                    words[-1] = b" ".join(cut[number].split()).decode()
                    out.append((np.full(len(keys), number, np.int32), keys, kinds, words))
                number, keys, kinds, words = (np.concatenate(c) for c in zip(*out))
                ids = pa.array(np.full(len(keys), doc_id, np.int64))
                yield pa.RecordBatch.from_arrays([ids, pa.array(number), pa.array(keys), pa.array(kinds), pa.array(words, pa.string())], ["doc_id", "line", "key", "kind", "words"])

    texts = _texts(docs).join(chosen, "doc_id").select("doc_id", "text", "lines")
    return texts.mapInArrow(made, "doc_id long, line int, key long, kind int, words string")


def _near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``at`` and ``first`` for distinct lines that are one word away from an earlier one."""
    halves = distinct.select("first", F.explode("halves").alias("key"))
    shared = halves.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chosen = halves.join(shared, "key", "left_semi").select("first.*").distinct()
    variants = stored(_variants(docs, chosen).withColumn("at", F.struct("doc_id", "line")).drop("doc_id", "line"), "line-variants")
    whole, other = F.when(F.col("kind") == WHOLE, F.col("at")), F.when(F.col("kind") != WHOLE, F.col("at"))
    keys = variants.groupBy("key").agg(F.count("*").alias("n"), F.min(whole).alias("whole"), F.min(other).alias("other")).where("n > 1")
    partner = F.when(F.col("kind") == SHORTER, F.col("whole")).otherwise(F.col("other"))
    linked = variants.select("key", "kind", "at").join(keys, "key").withColumn("first", partner).where("first < at")
    linked = linked.groupBy("at").agg(F.min("first").alias("first"))
    words = variants.where(F.col("kind") == WHOLE).select("at", "words")
    pairs = linked.join(words, "at").join(words.select(F.col("at").alias("first"), F.col("words").alias("first_words")), "first")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [within_one_word(a, b) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.filter(pa.array(close, pa.bool_())).select([0, 1])

    pairs = pairs.select("at", "first", "words", "first_words")
    return pairs.mapInArrow(verified, pairs.select("at", "first").schema)


def repeated_lines(docs: DataFrame, near_words: int = 8) -> DataFrame:
    """The lines of ``docs`` that repeat an earlier one, in order of ``doc_id`` and line.

    Returns ``doc_id``, ``line`` (from 0), ``first_doc_id`` and ``first_line`` of
    the line that stays or was itself a near repeat, and ``edits``, 0 or 1.
    White space between words makes no difference and blank lines never count.
    Documents with a null id or text have no lines here, and rows that repeat
    an id count as one document.
    """
    lines = stored(_lines(docs, near_words), "lines")
    distinct = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.first("halves").alias("halves"))
    distinct = stored(distinct, "distinct-lines")
    near = _near_lines(docs, distinct.where("size(halves) > 0")).select(F.col("at").alias("of"), F.col("first").alias("near"))
    known = distinct.select("hash", "first").join(near, F.col("first") == F.col("of"), "left").select("hash", "first", "near")
    at = F.struct("doc_id", "line")
    found = lines.select("doc_id", "line", "hash").join(known, "hash").withColumn("again", at != F.col("first"))
    found = found.where("again or near is not null").withColumn("kept", F.when(F.col("again"), F.col("first")).otherwise(F.col("near")))
    return found.select("doc_id", "line", F.col("kept.doc_id").alias("first_doc_id"), F.col("kept.line").alias("first_line"), (~F.col("again")).cast("int").alias("edits"))


def drop_repeated_lines(docs: DataFrame, near_words: int = 8) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``; ``n_chars``, if there is one, follows.

    Every row stays, even if no line of it does, and so do all other columns,
    whatever their names.  Rows with a null id or text stay as they are.
    """
    repeats = repeated_lines(docs, near_words).groupBy(F.col("doc_id").alias("repeats of")).agg(F.collect_set("line").alias("repeated lines"))
    gone = F.col("repeated lines")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i)), "\n")
    rows = docs.join(repeats, F.col("doc_id") == F.col("repeats of"), "left").withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(gone.isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return rows.select(docs.columns)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All repeated lines of all documents."""
    return repeated_lines(read_documents(spark, folder))
