import tracemalloc
import zlib

import numpy as np
from tokenizers import Tokenizer, normalizers

from animelake.llm.packing import BestFit, WordIds, pack_documents


def test_best_fit_takes_the_tightest_sequence_and_closes_the_fullest():
    bins = BestFit(capacity=10, open_limit=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (9, 8, 7)] == [(2, 0), (3, 0), (4, 0)]  # the third open one closes sequence 2
    assert bins.place(1) == (3, 8)


def test_word_ids_equal_plain_encoding(letter_tokenizer):
    ids = WordIds(letter_tokenizer)
    texts = ["Ab, cd. ab", "a,b., .. ,", "", "x \x01 y\x01", "ab ab\tAB"]
    plain = [np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes() for text in texts]
    assert ids([text.encode() for text in texts]) == plain
    assert [ids([text.encode()])[0] for text in reversed(texts)] == plain[::-1]


def test_a_repeated_word_costs_no_object_for_each_place(letter_tokenizer):
    ids, words = WordIds(letter_tokenizer), 300_000
    text = b"ab cd. " * (words // 2)
    (once,) = ids([b"ab cd."])
    tracemalloc.start()
    (coded,) = ids([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert coded == once * (words // 2)
    assert peak < 60 * words


def test_capitals_keep_marks_that_small_letters_merge_with(letter_tokenizer):
    tokenizer = Tokenizer.from_str(letter_tokenizer)
    tokenizer.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    text = "AB. T\u0308, t\u0308 T"
    plain = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    assert WordIds(tokenizer.to_str())([text.encode()]) == [plain]


def test_pieces_restore_every_document_and_fill_sequences(odd_documents, no_documents, letter_tokenizer):
    pieces = pack_documents(odd_documents, letter_tokenizer, capacity=64).collect()
    tokenizer = WordIds(letter_tokenizer).tokenizer
    wanted = []
    for row in odd_documents.collect():
        ids = np.array([*tokenizer.encode(row.text or "").ids, 0], dtype="<u4")
        wanted += [(row.doc_id, k, s, len(ids[s : s + 64]), zlib.crc32(ids[s : s + 64].tobytes())) for k, s in enumerate(range(0, len(ids), 64))]
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted((tuple(p[:5]) for p in pieces), key=key) == sorted(wanted, key=key)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(no_documents, letter_tokenizer).count() == 0
