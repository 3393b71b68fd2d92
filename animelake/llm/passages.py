"""Passages that repeat across documents, by MinHash banding of paragraphs.

Every line of five words or more is a paragraph.  Lines of equal wording share a
hash.  Lines that are similar as a whole meet in one of several MinHash bands,
each is compared with the leading members of its bands, and the exact Jaccard
similarity of their shingles decides.  So work grows with the lines, not with
the pairs in a band, however common a band is.  Where leaders cannot tell whether
two lines of a band are similar, their rarest shingles bring them together.
Connected lines form a cluster whose earliest member stays.

But a copied passage often sits in the midst of a line, so further paragraphs are
not taken from the layout.  They are runs of ``length`` words that start where the
words themselves say: at the shingle with the least hash of any ``spacing`` in a
row.  A passage of ``spacing + length`` words or more therefore yields an equal
paragraph wherever it is copied to, and so does an edited one with that many
words between two edits.

Paragraphs only show where copied text lies.  Each match is extended to both
sides while the words agree with the original, and matches that touch are merged,
so that the whole passage is returned.  For that, texts with matches are cut into
blocks of words, and only blocks with a match in common are laid side by side.

Texts are cut into words, hashed and searched in whole runs of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.llm.components import connected_components
from animelake.llm.storage import read_documents, stored

SHINGLE = 5
#: Base of all rolling hashes and its inverse modulo 2**64.
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
#: Words of a block that matches are extended in, and the words around it that it also has.  A match has to
#: be extended no further than to the next paragraph, which has a match of its own.
BLOCK, MARGIN = 1024, 64
#: Bands of a line and the least hashes in each.  Of lines with a similarity of 0.8, 99 in 100 share a band.
BANDS, ROWS = 5, 2
#: How often the members of a band choose a leader, each time among those that none was similar to.
ROUNDS = 4
#: Bytes of text that are hashed at a time, and of the documents that are searched at a time.
PIECE, RUN = 1 << 18, 1 << 21

WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def mixed_bits(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        return values ^ (values >> np.uint64(29))


#: A random number for each byte.
BYTES = mixed_bits(mixed_bits(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values in each range, equal wherever an equal range lies."""
    bits = int(len(values)).bit_length()
    upto = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, bits)[: len(values)], out=upto[1:])
    return mixed_bits((upto[ends] - upto[starts]) * _powers(INVERSE, bits)[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """The words of a run of documents, one after the other."""

    ids: np.ndarray  #: Document ids.
    edges: np.ndarray  #: Where each document's words begin, and the end of the last.
    hashes: np.ndarray
    lines: np.ndarray  #: Where each line with a word begins, and the end of the last.


def hashed_words(texts: bytes, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the words in joined texts that begin at ``edges``."""
    data = np.frombuffer(texts, np.uint8)
    inside = ~WHITE[data]
    fresh = inside.copy()
    fresh[1:] &= WHITE[data[:-1]]
    edges = edges[edges < len(data)]
    fresh[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    last[before] = inside[before]
    starts, ends = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    hashes, done = [], 0
    while done < len(starts):
        # Whole words of about a piece; a longer word makes a piece of its own.
        stop = max(int(np.searchsorted(ends, starts[done] + PIECE, "right")), done + 1)
        first = starts[done]
        hashes.append(range_hashes(BYTES[data[first : ends[stop - 1]]], starts[done:stop] - first, ends[done:stop] - first))
        done = stop
    return starts, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def word_runs(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch with columns ``doc_id`` and ``text``, a few documents or a single long one at a time."""
    ids, texts = batch.column(0).to_numpy(), batch.column(1)
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    row = 0
    while row < len(ids):
        before = ends[row - 1] if row else 0
        stop = max(int(np.searchsorted(ends, before + RUN, "right")), row + 1)
        joined = b"".join(texts[row:stop].to_pylist()).lower()
        edges = np.concatenate([[0], ends[row:stop] - before])
        places, hashes = hashed_words(joined, edges)
        documents = np.searchsorted(places, edges)
        breaks = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord("\n"))
        lines = np.unique(np.concatenate([documents, np.searchsorted(places, breaks)]))
        yield Words(ids[row:stop], documents, hashes, lines)
        row = stop


def shingle_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash for every run of five words, given those of the words."""
    total = np.zeros(max(len(hashes) - SHINGLE + 1, 0), dtype=np.uint64)
    for k in range(SHINGLE):
        total = total * np.uint64(BASE) + hashes[k : k + len(total)]
    return mixed_bits(total)


def _sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """The least (or greatest) of every ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = least(values[:-step], values[step:])
        have += step
    return values


def paragraph_starts(shingles: np.ndarray, edges: np.ndarray, length: int, spacing: int) -> np.ndarray:
    """Where paragraphs of ``length`` words start: the least shingle of each ``spacing`` in a row of a document.

    ``edges`` are those of the documents.  One with fewer places for a paragraph has one, at the least of them.
    """
    chosen = np.zeros(len(shingles), bool)
    counts = np.maximum(np.diff(edges) - length + 1, 0)
    if len(shingles) >= spacing:
        least = _sliding(shingles, spacing, np.minimum)
        # Only rows of shingles that lie in one document count.
        whole = np.zeros(len(shingles) + 1, np.int32)
        long = counts >= spacing
        whole[edges[:-1][long]] += 1
        whole[(edges[:-1] + counts - spacing + 1)[long]] -= 1
        least = np.where(np.cumsum(whole)[: len(least)] > 0, least, np.uint64(0))
        around = np.zeros(len(least) + 2 * (spacing - 1), np.uint64)
        around[spacing - 1 : spacing - 1 + len(least)] = least
        chosen = _sliding(around, spacing, np.maximum) == shingles
    few = (counts > 0) & (counts < spacing)
    for start, count in zip(edges[:-1][few].tolist(), counts[few].tolist()):
        chosen[start + int(np.argmin(shingles[start : start + count]))] = True
    return np.flatnonzero(chosen)


def line_bands(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bands of lines whose shingles go from ``starts`` to ``ends``, one row for each line."""
    edges = np.stack([starts, ends], axis=1).ravel()
    factors = BYTES[: BANDS * ROWS] | np.uint64(1)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    shingles = np.append(shingles, np.uint64(0))
    for k, factor in enumerate(factors):
        least = np.minimum.reduceat(shingles * factor, edges)[::2]
        bands[:, k // ROWS] = mixed_bits(bands[:, k // ROWS] ^ least ^ np.uint64(k + 1))
    return bands


def _texts(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.where("doc_id is not null and text is not null")


def _long_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = words.lines[:-1], words.lines[1:]
    long = ends - starts >= SHINGLE
    return starts[long], ends[long]


def _places(words: Words, starts: np.ndarray) -> list[pa.Array]:
    """``doc_id`` and ``start`` in the document of places in a run."""
    documents = np.searchsorted(words.edges, starts, "right") - 1
    return [pa.array(words.ids[documents], pa.int64()), pa.array(starts - words.edges[documents], pa.int32())]


def _paragraphs(docs: DataFrame, length: int, spacing: int) -> DataFrame:
    """``doc_id``, ``start``, ``length`` (in words), ``wording`` and ``bands`` of all paragraphs; only lines have bands."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_runs(batch):
                shingles = shingle_hashes(words.hashes)
                starts, ends = _long_lines(words)
                inner = paragraph_starts(shingles, words.edges, length, spacing)
                bands = line_bands(shingles, starts, ends - SHINGLE + 1) if len(starts) else np.zeros((0, BANDS), np.uint64)
                wordings = range_hashes(words.hashes, np.concatenate([starts, inner]), np.concatenate([ends, inner + length]))
                wordings[len(starts) :] ^= np.uint64(BASE)
                sizes = np.concatenate([[0], np.full(len(starts), BANDS), np.zeros(len(inner), np.int64)])
                columns = [*_places(words, np.concatenate([starts, inner])), pa.array(np.concatenate([ends - starts, np.full(len(inner), length)]), pa.int32())]
                columns += [pa.array(wordings.view(np.int64)), pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(bands.ravel().view(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "wording", "bands"])

    return _texts(docs).mapInArrow(cut, "doc_id long, start int, length int, wording long, bands array<long>")


def _line_shingles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and all ``shingles``, as 32-bit hashes, of the lines that have any."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_runs(batch):
                shingles = shingle_hashes(words.hashes)
                starts, ends = _long_lines(words)
                sizes = ends - starts - SHINGLE + 1
                upto = np.concatenate([[0], np.cumsum(sizes)])
                own = shingles[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])]
                sets = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(own.astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([*_places(words, starts), sets], ["doc_id", "start", "shingles"])

    return _texts(docs).mapInArrow(cut, "doc_id long, start int, shingles array<int>")


def _with_overlap(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """Pairs ``wording``, ``leader`` with the number of shingles that both have (``shared``) and that either has (``all``)."""
    pairs = pairs.join(compared.withColumnRenamed("shingles", "x"), "wording").join(compared.select(F.col("wording").alias("leader"), F.col("shingles").alias("y")), "leader")
    pairs = pairs.select("wording", "leader", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
    return pairs.select("wording", "leader", "shared", (F.col("sizes") - F.col("shared")).alias("all"))


def _links_by_rare_shingles(compared: DataFrame, unsettled: DataFrame, similarity: float) -> DataFrame:
    """Links ``wording``, ``leader`` of all similar lines of ``unsettled`` of which at least one is ``open``.

    Of ``n`` shingles, similar lines share at least ``similarity * n``, so they share one of the ``n`` less that many,
    plus one, that are rarest in either.
    """
    each = compared.join(unsettled, "wording").select("wording", "open", F.explode("shingles").alias("shingle"))
    counted = each.join(each.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    ranked = counted.groupBy("wording", "open").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ranked")).withColumn("size", F.size("ranked"))
    rarest = F.slice("ranked", 1, F.col("size") - F.ceil(F.col("size") * similarity - 1e-6).cast("int") + 1)
    # At the first shingle that both have, they share at most it and what follows it in either.
    entries = ranked.select("wording", "open", "size", F.posexplode(rarest).alias("at", "entry")).where("entry.n > 1")
    entries = stored(entries.select("wording", "open", "size", (F.col("size") - F.col("at")).alias("left"), "entry.shingle"), "rare-shingles")
    others = entries.select(F.col("wording").alias("leader"), F.col("open").alias("other_open"), F.col("size").alias("other_size"), F.col("left").alias("other_left"), "shingle")
    met = entries.where("open").join(others, "shingle").where("wording != leader and (not other_open or wording > leader)")
    enough = (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6
    pairs = stored(met.where(F.least("left", "other_left") >= enough).select("wording", "leader").distinct(), "line-pairs")
    return _with_overlap(pairs, compared).where(F.col("shared") >= similarity * F.col("all")).select("wording", "leader")


def _similar_lines(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links ``wording``, ``leader`` that connect all wordings of ``lines`` that share a band and are similar.

    Each line is compared with the leader of every band that it is in: the member
    whose shingles are the most common among all such lines.  That is the text that
    others are edits of, as edits bring rare shingles.
    Members that are not similar to it choose a leader among themselves next.

    Two lines stay unsettled if no leader was similar to either, or if one was only
    to the first.  The second then has at most twice the distance of similar lines
    to that leader, as distances obey the triangle inequality.
    """
    keyed = lines.select("wording", F.explode("bands").alias("band"))
    sizes = stored(keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "bands")
    met = keyed.join(sizes, "band").groupBy("wording").agg(F.collect_list("band").alias("met"), F.max("n").alias("most"))
    met = stored(met.select("wording", "most", "met"), "band-members")

    chosen = stored(met.select("wording", "most").join(lines.select("wording", "first.*"), "wording"), "chosen-lines")
    # All texts are cut where they are read: shingles take less room than the texts that they come from.
    compared = _line_shingles(docs).join(chosen, ["doc_id", "start"]).groupBy("wording").agg(F.first("most").alias("most"), F.first("shingles").alias("shingles"))
    compared = stored(compared.select("wording", "most", F.array_distinct("shingles").alias("shingles")), "compared-lines")
    # In a band of two either may lead, so only the lines of others are weighed.
    each = compared.where("most > 2").select("wording", F.explode("shingles").alias("shingle"))
    common = stored(each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "common-shingles")
    company = stored(each.join(common, "shingle").groupBy("wording").agg(F.sum("n").alias("company")), "company")
    members = met.join(company, "wording", "left").select("wording", F.coalesce("company", F.lit(0)).alias("company"), F.explode("met").alias("band"))
    compared = compared.drop("most")
    links, unsettled = [], []
    for _ in range(ROUNDS):
        leaders = members.groupBy("band").agg(F.max(F.struct("company", "wording")).alias("leader"), F.count("*").alias("n")).where("n > 1")
        near = members.join(stored(leaders.select("band", F.col("leader.wording").alias("leader")), "band-leaders"), "band").where("wording != leader")
        pairs = _with_overlap(stored(near.select("wording", "leader").distinct(), "line-pairs"), compared).where(F.col("shared") >= (2 * similarity - 1) * F.col("all") - 1e-6)
        pairs = stored(pairs.select("wording", "leader", (F.col("shared") >= similarity * F.col("all")).alias("similar")), "similar-lines")
        similar = pairs.where("similar").select("wording", "leader")
        links.append(similar)
        # Only leaders with similar lines and others around them leave some unsettled.
        mixed = pairs.groupBy("leader").agg(F.min("similar").alias("none"), F.max("similar").alias("some")).where("some and not none")
        unsettled.append(pairs.join(mixed.select("leader"), "leader").select("wording", (~F.col("similar")).alias("open")))
        members = stored(near.join(similar, ["wording", "leader"], "left_anti").select("wording", "company", "band"), "band-members")
        if members.isEmpty():
            break
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    unsettled.append(members.join(crowded, "band").select("wording", F.lit(True).alias("open")))
    unsettled = stored(reduce(DataFrame.union, unsettled).groupBy("wording").agg(F.max("open").alias("open")), "unsettled-lines")
    if not unsettled.isEmpty():
        links.append(_links_by_rare_shingles(compared, unsettled, similarity))
    return reduce(DataFrame.union, links)


def _word_blocks(docs: DataFrame) -> DataFrame:
    """Hashes of the words of each text, as ``words`` of ``block`` (from 0) with a margin on both sides."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_runs(batch):
                short, out = words.hashes.astype(np.uint32), []
                for doc_id, start, end in zip(words.ids.tolist(), words.edges[:-1].tolist(), words.edges[1:].tolist()):
                    for at in range(start, end, BLOCK):
                        out.append((doc_id, (at - start) // BLOCK, short[max(at - MARGIN, start) : min(at + BLOCK + MARGIN, end)].tobytes()))
                columns = list(zip(*out)) or [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], ["doc_id", "block", "words"])

    return _texts(docs).mapInArrow(cut, "doc_id long, block int, words binary")


def agreeing(words: np.ndarray, others: np.ndarray, at: np.ndarray, other_at: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places ``at`` and ``other_at`` on, going by ``step``, at most ``room`` for each."""
    agreed, going, k = np.zeros(len(at), np.int64), np.flatnonzero(room > 0), 0
    while len(going):
        going = going[words[at[going] + k * step] == others[other_at[going] + k * step]]
        k += 1
        agreed[going] = k
        going = going[room[going] > k]
    return agreed


def _extended(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches as ``doc_id``, ``first_doc_id``, ``shift``, ``start`` and ``end``, as far as the words around them agree."""
    # Most texts have matches, so all are cut where they are read; to pick some would move every text.
    blocks = _word_blocks(docs)
    in_block = lambda c: F.floor(F.col(c) / BLOCK).cast("int")
    pairs = matches.groupBy("doc_id", in_block("start").alias("block"), "first_doc_id", in_block("first_start").alias("first_block"))
    pairs = pairs.agg(F.collect_list(F.struct("start", "length", "first_start")).alias("found"))
    # Both sides rename every column, so that Spark cuts and shuffles the blocks once for the two joins.
    copies = blocks.select(F.col("doc_id").alias("copy_id"), F.col("block").alias("copy_block"), F.col("words").alias("copy_words"))
    firsts = blocks.select(F.col("doc_id").alias("original_id"), F.col("block").alias("original_block"), F.col("words").alias("first_words"))
    pairs = pairs.join(copies, F.expr("doc_id = copy_id and block = copy_block")).withColumnRenamed("copy_words", "words")
    pairs = pairs.join(firsts, F.expr("first_doc_id = original_id and first_block = original_block"))

    def laid_out(column: pa.Array, block: pa.Array, row: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple:
        """All words of a column, and for each match its place there and the words before and after it."""
        upto = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy() // 4)])
        before = at - np.maximum(block.to_numpy().astype(np.int64) * BLOCK - MARGIN, 0)[row]
        return np.frombuffer(b"".join(column.to_pylist()), np.uint32), upto[row] + before, before, np.diff(upto)[row] - before - length

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, first_doc_id, block, first_block, words, first_words, found = batch.columns
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(found).to_numpy())
            start, length, first_start = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in found.flatten().flatten())
            words, at, before, after = laid_out(words, block, row, start, length)
            others, other_at, other_before, other_after = laid_out(first_words, first_block, row, first_start, length)
            left = agreeing(words, others, at - 1, other_at - 1, np.minimum(before, other_before), -1)
            right = agreeing(words, others, at + length, other_at + length, np.minimum(after, other_after), 1)
            spans = {"doc_id": doc_id.to_numpy()[row], "first_doc_id": first_doc_id.to_numpy()[row], "shift": start - first_start, "start": start - left, "end": start + length + right}
            yield pa.RecordBatch.from_pandas(pd.DataFrame(spans).drop_duplicates(), preserve_index=False)

    pairs = pairs.select("doc_id", "first_doc_id", "block", "first_block", "words", "first_words", "found")
    return pairs.mapInArrow(extend, "doc_id long, first_doc_id long, shift long, start long, end long")


def merged_spans(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans ``(first_doc_id, shift, start, end)`` of a document, merged where they touch and cut where others overlap."""
    whole: list[list[int]] = []
    for first, shift, start, end in sorted(spans):
        if whole and whole[-1][2:] == [first, shift] and start <= -whole[-1][1]:
            whole[-1][1] = min(whole[-1][1], -end)
        else:
            whole.append([start, -end, first, shift])
    apart, reached = [], 0
    for start, end, first, shift in sorted(whole):
        if -end > reached:
            start = max(start, reached)
            reached = -end
            apart.append((first, shift, start, reached))
    return apart


def _merged(extended: DataFrame) -> DataFrame:
    """The passages that extended matches add up to, free of overlaps within a document.

    A document's matches are gathered in one row, as its text is.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, spans in zip(batch.column(0).to_pylist(), batch.column(1)):
                columns = (c.to_pylist() for c in spans.values.flatten())
                out += [(doc_id, start, end - start, first, start - shift) for first, shift, start, end in merged_spans(list(zip(*columns)))]
            columns = list(zip(*out)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "first_doc_id", "first_start"])

    spans = extended.groupBy("doc_id").agg(F.collect_list(F.struct("first_doc_id", "shift", "start", "end")).alias("spans"))
    return spans.mapInArrow(merge, "doc_id long, start int, length int, first_doc_id long, first_start int")


def _originals(docs: DataFrame, paragraphs: DataFrame, similarity: float) -> DataFrame:
    """``wording`` and ``first``, the place of the original, of all paragraphs that repeat or are similar to others."""
    at = F.struct("doc_id", "start")
    wordings = paragraphs.groupBy("wording").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.first("length").alias("length"), F.first("bands").alias("bands"))
    # Paragraphs of one document that overlap may be equal by nature; that is no repeat.
    wordings = wordings.withColumn("repeats", F.expr("first.doc_id < last.doc_id or last.start - first.start >= length"))
    wordings = stored(wordings.where("repeats or size(bands) > 0").select("wording", "first", "repeats", "bands"), "wordings")

    clusters = connected_components(_similar_lines(docs, wordings.where("size(bands) > 0"), similarity), "wording", "leader").withColumnRenamed("node", "wording")
    clusters = stored(clusters.join(wordings.select("wording", "first"), "wording"), "clusters")
    earliest = clusters.groupBy("component").agg(F.min("first").alias("earliest"))
    clusters = clusters.select("wording", "component").join(earliest, "component").select("wording", "earliest")
    known = wordings.join(clusters, "wording", "left").where("repeats or earliest is not null")
    return stored(known.select("wording", F.coalesce("earliest", "first").alias("first")), "originals")


def repeated_passages(docs: DataFrame, length: int = 18, spacing: int = 32, similarity: float = 0.8) -> DataFrame:
    """Passages that occur more than once, in one document or several.

    Returns ``doc_id``, ``start`` and ``length`` (in words) of each whole passage,
    ``first_doc_id`` and ``first_start`` of its original, and ``removed``, true
    for copies and false for originals.  Copies in a document do not overlap.  An
    original can hold words that are a copy of still earlier ones.  Letter case of A-Z and the kind of white space
    make no difference.  Documents without id or text, or without a line of five
    words, have none; rows that repeat an id count as one document.  Other columns
    are not read.  A text takes up to about thirty times its size in memory.
    """
    paragraphs = stored(_paragraphs(docs, length, spacing), "paragraphs")
    originals = _originals(docs, paragraphs, similarity)
    found = paragraphs.select("doc_id", "start", "length", "wording").join(originals, "wording").where(F.struct("doc_id", "start") != F.col("first"))
    found = stored(found.select("doc_id", "start", "length", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")), "matches")
    copies = stored(_merged(_extended(docs, found)), "passages")
    firsts = copies.groupBy("first_doc_id", "first_start").agg(F.max("length").alias("length"))
    firsts = firsts.select(F.col("first_doc_id").alias("doc_id"), F.col("first_start").alias("start"), "length", "first_doc_id", "first_start", F.lit(False).alias("removed"))
    return copies.withColumn("removed", F.lit(True)).union(firsts)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """All passages that repeat across all documents."""
    return repeated_passages(read_documents(spark, folder))
