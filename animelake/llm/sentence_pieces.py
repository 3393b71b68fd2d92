"""Encoding texts into the ids of a SentencePiece model, and decoding them, by distinct words.

SentencePiece marks every space, and most models have no piece in which a
marker follows another character.  Pieces then never cross from one marked word
to the next, so a word has the same ids wherever it stands.  Each worker keeps a
table of distinct marked words and their ids: a block of texts is cut into
marked words, those that the table lacks are segmented once, and the ids are
joined back in the order of the words.  The result equals that of the library
on whole texts.  Models whose pieces do cross, or that change the text first,
encode whole texts instead.

Nothing is shuffled.  A task holds one block of texts and the bounded table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from animelake.llm.storage import read_documents
from animelake.llm.word_table import WordTable, in_blocks

#: What SentencePiece writes for a space.
MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Words that are segmented in one call.
WORDS_AT_ONCE = 1_000
#: Words in a generation of a worker's table. Encoding and decoding run side by side, so that each core has two workers.
WORDS_KEPT = 250_000
#: Characters that are encoded, and ids that are decoded, before their results leave the worker.
BLOCK = 500_000


def words_stand_alone(model: bytes) -> bool:
    """Whether a marked word has the same ids in every text: the model merges pairs, takes texts as they are
    with a marker before the first word, and has no piece in which a marker follows another character."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    plain = not spec.normalizer_spec.precompiled_charsmap and not spec.normalizer_spec.remove_extra_whitespaces
    marked = spec.normalizer_spec.add_dummy_prefix and spec.normalizer_spec.escape_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
    merging = spec.trainer_spec.model_type == spec.trainer_spec.BPE and spec.trainer_spec.byte_fallback
    return plain and marked and merging and not any(MARK in piece.piece.lstrip(MARK) for piece in spec.pieces)


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker."""
    words = text.split(" ")
    if MARK in text or "" in words:  # markers in a row belong to one word
        words = [word[1:] for word in MARKED_WORD.findall(MARK + text.replace(" ", MARK))] if text else []
    return words


class PieceIds:
    """Ids of texts as little-endian 32-bit numbers."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.by_words = words_stand_alone(model)
        self.table = WordTable(self._learn, WORDS_KEPT)
        self.opening = np.array([self.pieces.id_to_piece(i).startswith(MARK) for i in range(self.pieces.get_piece_size())])

    def _learn(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        simple = []
        for word in words:
            if word == "":  # a marker alone, which no text of its own gives
                yield word, np.array([self.pieces.piece_to_id(MARK)], "<i4").tobytes()
            elif word[0] == MARK:
                yield word, np.array(self.pieces.encode(word.replace(MARK, " ")), "<i4").tobytes()
            else:
                simple.append(word)
        # Each simple word has one marker, in its first piece, so joined words can be told apart again.
        for first in range(0, len(simple), WORDS_AT_ONCE):
            some = simple[first : first + WORDS_AT_ONCE]
            ids = np.array(self.pieces.encode(" ".join(some)), "<i4")
            starts = (4 * np.flatnonzero(self.opening[ids])).tolist()
            coded = ids.tobytes()
            yield from ((word, coded[a:b]) for word, a, b in zip(some, starts, [*starts[1:], len(coded)], strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if self.by_words:
            return self.table.joined([marked_words(text) for text in texts])
        return [np.array(ids, "<i4").tobytes() for ids in self.pieces.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def piece_ids(model: bytes) -> PieceIds:
    """The model with the words that a Python worker has met, kept from task to task."""
    return PieceIds(model)


def encode_texts(docs: DataFrame, model: bytes, end: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``, which has ``doc_id`` and ``text``.

    ``model`` holds the bytes of a SentencePiece model file and travels with the
    tasks.  With ``end`` the model's end id closes each text.  A null text counts
    as empty; null ids and repeated rows are encoded like any other row, and
    other columns are left out.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = piece_ids(model)
        last = np.array([ids_of.pieces.eos_id()] if end else [], "<i4").tobytes()
        for batch in batches:
            done = 0
            for texts in in_blocks(batch.column(1), BLOCK):
                coded = [ids + last for ids in ids_of([text or "" for text in texts])]
                offsets = np.cumsum([0, *map(len, coded)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), ids], ["doc_id", "ids"])
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id long, ids array<int>")


def id_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[list[int] | None]]]:
    """The rows of ``batch`` (``doc_id``, ``ids``) in parts of about ``BLOCK`` ids, or one row if it is longer, each with its lists of ids."""
    column = batch.column(1)
    ends, known, first = column.offsets.to_numpy(), column.is_valid().to_pylist(), 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK, "right")) - 1)
        ids = column.values.slice(ends[first], ends[last] - ends[first]).to_numpy().tolist()
        places = (ends[first : last + 1] - ends[first]).tolist()
        yield batch.slice(first, last - first), [ids[a:b] if there else None for a, b, there in zip(places, places[1:], known[first:last])]
        first = last


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the model gives for the ids; null ids give null."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_ids(model).pieces
        for batch in batches:
            for rows, lists in id_blocks(batch):
                texts = [None if ids is None else pieces.decode(ids) for ids in lists]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")


def read_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file."""
    with open(path, "rb") as file:
        return file.read()


def piece_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with an end id and decoded again: the number of ids, and digests of the ids and the decoded text.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = decode_ids(encode_texts(read_documents(spark, folder), model), model)
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
