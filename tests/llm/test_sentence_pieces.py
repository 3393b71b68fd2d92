import hashlib
import os
import random
import time

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from animelake.llm import sentence_pieces
from animelake.llm.sentence_pieces import MARK, PieceIds, decode_ids, encode_texts, id_blocks, piece_digests_job, read_model, words_stand_alone
from animelake.llm.word_table import WordTable


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_table_learns_each_word_once_and_keeps_words_in_use():
    asked = []

    def learn(words):
        asked.extend(words)
        return [(w, w.upper().encode()) for w in words]

    table = WordTable(learn, limit=3)
    assert table.joined([["a", "b", "a"], []]) == [b"ABA", b""]
    for rare in "cdefg":
        assert table.joined([["a", rare]]) == [b"A" + rare.upper().encode()]
    assert asked.count("a") == 1 and len(table.newer) <= 3 and len(table.older) <= 3


def test_long_words_fill_a_table_sooner():
    table = WordTable(lambda words: [(w, w.encode()) for w in words], limit=1_000)
    for k in range(100):
        text = f"{k:03}" * 1_000
        assert table.joined([[text, "a"]]) == [text.encode() + b"a"]
        assert sum(map(len, [*table.newer, *table.older])) <= 2 * 20 * 1_000


def test_new_words_do_not_take_longer_in_a_full_table():
    table = WordTable(lambda words: [(w, b"x") for w in words])
    table.older = dict.fromkeys(map(str, range(500_000)), b"x")
    before = time.process_time()
    for k in range(500):
        assert table.joined([[f"new {k}", str(k)]]) == [b"xx"]
    assert time.process_time() - before < 1


def test_ids_equal_the_library_on_random_texts(model):
    assert words_stand_alone(model)
    library, ids_of, draw = SentencePieceProcessor(model_proto=model), PieceIds(model), random.Random(3)
    parts = [" ", "  ", MARK, "\n", "\t", "a", "the", "Straße", "漢字", "\U0001f600", "</s>", "<0x0A>", "\x00", "　", "é", "123,", "."]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(3000)] + ["", " ", "   ", MARK]
    for text, ids in zip(texts, ids_of(texts)):
        assert ids == b"".join(i.to_bytes(4, "little") for i in library.encode(text)), text


def test_models_with_pieces_across_words_encode_whole_texts(model):
    from sentencepiece import sentencepiece_model_pb2

    crossing = sentencepiece_model_pb2.ModelProto.FromString(model)
    crossing.pieces[300].piece = f"{MARK}of{MARK}the"
    crossing = crossing.SerializeToString()
    assert not words_stand_alone(crossing)
    text = "one of the words"
    assert PieceIds(crossing)([text]) == [b"".join(i.to_bytes(4, "little") for i in SentencePieceProcessor(model_proto=crossing).encode(text))]


def test_workers_hold_few_words(model):
    ids_of = PieceIds(model)
    for first in range(0, 1_000_000, 50_000):
        ids_of([" ".join(map(str, range(first, first + 50_000)))])
    assert len(ids_of.table.newer) + len(ids_of.table.older) <= 500_000


def test_ids_are_decoded_in_small_parts(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "BLOCK", 4)
    lists = [[9], [1, 2], [], None, [3, 4], [5, 6, 7, 8, 9], None, [1]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "ids"])
    parts = list(id_blocks(batch.slice(1)))
    assert [len(rows) for rows, _ in parts] == [4, 1, 2]
    assert [row for _, part in parts for row in part] == [row for rows, _ in parts for row in rows.column(1).to_pylist()] == lists[1:]


def test_odd_rows_round_trip(odd_documents, no_documents, model):
    encoded = encode_texts(odd_documents, model)
    rows = decode_ids(encoded, model).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.text) for r in rows) == sorted((r.doc_id is None, r.doc_id, r.text or "") for r in odd_documents.collect())
    assert all(r.ids[-1] == 2 for r in rows)
    assert decode_ids(encode_texts(no_documents, model), model).count() == 0


def test_digests_of_whole_documents(spark, sf001, model):
    library = SentencePieceProcessor(model_proto=model)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = set()
    for row in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect():
        ids = [*library.encode(row.text or ""), library.eos_id()]
        wanted.add((row.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    assert {tuple(r) for r in piece_digests_job(spark, sf001).collect()} == wanted
