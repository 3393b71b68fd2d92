"""Packing tokenised documents into fixed-length training sequences by bounded-space best fit.

Each task reads its documents, cuts only those longer than a sequence, and
places the pieces into open sequences.  A piece goes to the open sequence that
it fills best; the open sequences are indexed by their free space, with a
bitset of the free spaces that occur, so finding one is a shift and a
lowest-bit test.  When more than ``open_limit`` are open, the fullest closes.

Pieces arrive in blocks of ``lookahead`` and are placed longest first, which
leaves the short ones to fill what remains.  A task holds a block's lengths and
checksums and the open sequences, never the texts, and no row is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from animelake.llm.storage import read_documents
from animelake.llm.word_table import WordTable, in_blocks

SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
#: Words that are encoded in one call.
WORDS_AT_ONCE = 1_000


class BestFit:
    """Open sequences of ``capacity`` tokens, at most ``open_limit`` at a time."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces, self.open, self.made = 0, 0, 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset for a piece of ``length`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.open_limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.capacity - space


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers, encoding each distinct word once.

    The tokenizer must lower-case its input and never form a token across white
    space or between a letter and the punctuation after it.
    """

    #: A control character whose token stands between words that are encoded together.
    BREAK = "\x01"
    #: Turns white space into spaces, small letters into "a" and punctuation that ends a word into full stops.
    KINDS = bytes.maketrans(b"\t\n\v\f\r" + b"bcdefghijklmnopqrstuvwxyz" + b",;:!?#$%&*|<>", b" " * 5 + b"a" * 25 + b"." * 13)
    #: What the combining marks from U+0300 to U+033F begin with in UTF-8.
    MARKS = b"\xcc"

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.table = WordTable(self._learn)
        (self.break_id,) = self.tokenizer.encode(self.BREAK, add_special_tokens=False).ids
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = map(self.tokenizer.id_to_token, range(self.break_id + self.tokenizer.get_vocab_size()))
        self.closing = np.array([bool(ending and token and token.endswith(ending)) for token in tokens])

    def _ids(self, text: str) -> np.ndarray:
        # The batch call is the one that can do without the tokens' places in the text.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _encoded(self, texts: list[str], letters: bool) -> Iterator[bytes]:
        """The ids of words, from one call for all of them; ``letters`` says that they hold nothing else."""
        if letters:
            ids = self._ids(" ".join(texts))
            ends = np.flatnonzero(self.closing[ids]) + 1
            starts = np.append(0, ends[:-1])
        if not letters or len(ends) != len(texts):  # not one closing token each
            if any(self.BREAK in text for text in texts):
                yield from (self._ids(text).tobytes() for text in texts)
                return
            ids = self._ids(f" {self.BREAK} ".join(texts))
            ends = np.append(np.flatnonzero(ids == self.break_id), len(ids))
            starts = np.append(0, ends[:-1] + 1)
        coded = ids.tobytes()
        yield from (coded[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist()))

    def _learn(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """New words with their ids."""
        new: tuple[list[str], list[str]] = ([], [])
        for word in words:
            text = word.decode()
            new[text.isalpha()].append(text)
        for letters, texts in enumerate(new):
            for start in range(0, len(texts), WORDS_AT_ONCE):
                some = texts[start : start + WORDS_AT_ONCE]
                yield from zip(map(str.encode, some), self._encoded(some, bool(letters)))

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Texts cut around white space and before punctuation that follows a letter, and the number of parts before each text and in all."""
        data, ends = b"".join(texts), np.cumsum([0, *map(len, texts)])
        kinds = np.frombuffer(data.translate(self.KINDS), "u1")
        space = kinds == ord(" ")
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (space[1:] != space[:-1]) | ((kinds[:-1] == ord("a")) & (kinds[1:] == ord(".")))
        cut[ends] = True
        places = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        return words, np.searchsorted(places, ends)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        # What may name a special token is encoded whole, since lower-casing could make or break it.
        plain = {i: self._ids(text.decode()).tobytes() for i, text in enumerate(texts) if b"<|" in text}
        # Some capitals keep a mark apart that the small letter merges with, so texts with marks stay as they are.
        words, ends = self._words([b"" if i in plain else text if self.MARKS in text else text.lower() for i, text in enumerate(texts)])
        # Arrow numbers the words, so that only distinct ones become Python objects and are looked up.
        numbered = words.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.table.results(set(distinct))
        coded = pa.array([known[word] for word in distinct], pa.large_binary()).take(numbered.indices)
        _, offsets, ids = coded.buffers()
        places = np.frombuffer(offsets, "<i8")[ends].tolist()
        return [plain.get(i) or ids[a:b].to_pybytes() for i, (a, b) in enumerate(zip(places, places[1:]))]


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The words' ids that a Python worker has learnt, kept from task to task."""
    return WordIds(tokenizer)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_limit: int = 4096,
    lookahead: int = 4096,
) -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON text of a word-splitting tokenizer; it travels
    with the tasks, so executors need no file.  A document's ids are those of
    its text followed by ``end_id``; a null or empty text is ``end_id`` alone.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``.
    Repeated rows and null ids are packed like any other row.
    """

    last = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, bins = word_ids(tokenizer), BestFit(capacity, open_limit)
        first = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def placed() -> pa.RecordBatch:
            waiting.sort(key=lambda row: -row[3])
            rows = [(*row, first + sequence, offset) for row in waiting for sequence, offset in (bins.place(row[3]),)]
            waiting.clear()
            kinds = (pa.int64(), pa.int32(), *[pa.int64()] * 5)
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            coded = (ids for texts in in_blocks(batch.column(1)) for ids in ids_of([text or b"" for text in texts]))
            for doc_id, ids in zip(doc_ids, coded):
                ids += last
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    waiting.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                if len(waiting) >= lookahead:
                    yield placed()
        if waiting:
            yield placed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(packed, SCHEMA)


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with the tokenizer in the folder that TOKENIZER_DIR names."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_documents(read_documents(spark, folder), tokenizer)
