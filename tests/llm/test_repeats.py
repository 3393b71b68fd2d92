"""Repeated lines and passages, and reply order."""

import random

import numpy as np

from animelake.llm import passages
from animelake.llm.components import connected_components
from animelake.llm.line_dedup import drop_repeated_lines, repeated_lines, within_one_word
from animelake.llm.passages import _originals, _paragraphs, _similar_lines, hashed_words, paragraph_starts, repeated_passages, shingle_hashes
from animelake.llm.quotations import reply_order


def test_repeated_lines_equal_brute_force(spark):
    draw = random.Random(4)
    texts = ["\n".join(" ".join(draw.choices("ab", k=draw.choice([2, 8, 9, 10]))) for _ in range(6)) for _ in range(60)]
    found = {(r.doc_id, r.line) for r in repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    seen, wanted = [], set()
    for i, text in enumerate(texts):
        for k, line in enumerate(text.split("\n")):
            if any(line == s or min(len(line), len(s)) >= 15 and within_one_word(line, s) for s in seen):
                wanted.add((i, k))
            seen.append(line)
    assert found == wanted and len(found) < 6 * len(texts)


def test_cutting_lines_keeps_every_row(odd_documents, no_documents):
    cut = drop_repeated_lines(odd_documents)
    assert cut.columns == odd_documents.columns and cut.count() == odd_documents.count()
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[8] == "one\n\n" and texts[4] == "" and texts[3] == "word" and texts[0] is None
    assert drop_repeated_lines(no_documents).count() == 0
    named = odd_documents.selectExpr("*", "'kept' AS gone", "'kept' AS of")
    assert {(r.gone, r.of) for r in drop_repeated_lines(named).collect()} == {("kept", "kept")}


def test_passages_inside_lines_are_found(spark, odd_documents, no_documents):
    draw = random.Random(6)
    invent = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    passage = invent(50)
    texts = [f"{invent(draw.randrange(70))} {passage} {invent(draw.randrange(70))}" for _ in range(5)] + [invent(200) for _ in range(20)]
    rows = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} == set(range(5)) and {r.doc_id for r in rows if not r.removed} == {0}
    for r in rows:
        assert " ".join(texts[r.doc_id].split()[r.start : r.start + r.length]) in " ".join(passage.split())
    assert repeated_passages(no_documents).count() == 0 and {r.doc_id for r in repeated_passages(odd_documents).collect()} == {7}


def test_passages_are_returned_whole(spark):
    draw = random.Random(8)
    invent = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    passages = {k: invent(n) for k, n in enumerate((60, 150, 2500))}
    texts, wanted = [], set()
    for k in (0, 1, 2) * 4:
        before = invent(draw.randrange(1, 1500))
        wanted.add((len(texts), len(before), len(passages[k]), len(texts) >= 3))
        texts.append(" ".join([*before, *passages[k], *invent(draw.randrange(1, 90))]))
    rows = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.length, r.removed) for r in rows} == wanted and len(rows) == len(wanted)


def test_short_lines_inside_different_texts_are_found(spark):
    draw = random.Random(9)
    invent = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    notices = [invent(n) for n in (5, 12, *range(18, 49, 3))]
    texts = [f"{invent(draw.randrange(1, 90))}\n{notice}\n{invent(draw.randrange(1, 90))}" for notice in notices * 2]
    rows = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    wanted = {(i, text.split("\n")[1], i >= len(notices)) for i, text in enumerate(texts)}
    assert {(r.doc_id, " ".join(texts[r.doc_id].split()[r.start : r.start + r.length]), r.removed) for r in rows} == wanted


def test_texts_are_not_moved_to_compare_their_lines(spark, monkeypatch):
    cut, plans = passages._line_shingles, []

    def line_shingles(docs):
        plans.append(docs._jdf.queryExecution().optimizedPlan().toString())
        return cut(docs)

    monkeypatch.setattr(passages, "_line_shingles", line_shingles)
    texts = ["one two three four five six seven eight nine ten", "one two three four five six seven eight nine eleven"]
    repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert plans and not any("Join" in plan for plan in plans)


def test_edited_lines_are_found(spark):
    draw = random.Random(10)
    invent = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    lines = [invent(60) for _ in range(200)]
    edited = [[*line[:k], "edited", *line[k + 1 :]] for line in lines for k in [draw.randrange(25, 35)]]
    texts = [" ".join(invent(30)) + "\n" + " ".join(line) + "\n" + " ".join(invent(30)) for line in lines + edited]
    rows = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    whole = {r.doc_id for r in rows if r.removed and (r.start, r.length, r.first_doc_id) == (30, 60, r.doc_id - 200)}
    assert len(whole) >= 196


def test_reply_order(spark):
    # An invented thread: turn 3 answers turn 1, not turn 2, and quotes what that had quoted.
    rows = [
        (1, 0, "ann", "Shall we meet?\nOn Monday."),
        (1, 1, "bob", "> Shall we meet?\n> on  monday.\nYes."),
        (1, 2, "cat", "> Shall we meet?\nNo."),
        (1, 3, "ann", ">> Shall we meet?\n> Yes.\nFine."),
        (1, 4, "dan", "> lost text\nWhat?"),
        (1, 4, "dan", "> lost text\nWhat?"),
        (2, 0, None, None),
        (None, 0, "eve", "x"),
    ]
    found = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): (r.parent, r.root, r.depth, r.text) for r in found} == {
        (1, 0): (None, 0, 0, "Shall we meet?\nOn Monday."),
        (1, 1): (0, 0, 1, "Yes."),
        (1, 2): (0, 0, 1, "No."),
        (1, 3): (1, 0, 2, "Fine."),
        (1, 4): (None, 4, 0, "What?"),
        (2, 0): (None, 0, 0, None),
    }


def test_similar_lines_of_crowded_bands_equal_brute_force(spark):
    # Notices share some of their words, so bands hold over a hundred lines, some of several clusters; edits of a
    # notice are similar to it, but not to each other.
    draw = random.Random(11)
    invent = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    common = invent(15)
    lines = []
    for _ in range(4):
        notice = [*common, *invent(35)]
        lines.append(notice)
        for _ in range(149):
            k = draw.randrange(50)
            lines.append([*notice[:k], *invent(1), *notice[k + 1 :]])
    draw.shuffle(lines)
    sets = [{tuple(line[k : k + 5]) for k in range(46)} for line in lines]
    first = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and first[a] != first[b]:
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    docs = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id long, text string")
    originals = _originals(docs, _paragraphs(docs, 100, 32), 0.8).collect()
    found = {r.first.doc_id for r in originals}
    wanted = {k: f for k, f in enumerate(first) if first.count(f) > 1}
    assert len(wanted) > 500 and len(originals) >= 0.99 * len(wanted) and found == set(wanted.values())


def test_no_similar_line_of_a_band_is_lost(spark):
    # One band holds ten notices with edits of edits: many are similar to another edit only, not to the notice.
    draw = random.Random(13)
    invent = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    common, lines = invent(15), []
    for _ in range(10):
        edits = [[*common, *invent(45)]]
        for _ in range(11):
            line, k = draw.choice(edits), draw.randrange(60)
            edits.append([*line[:k], *invent(1), *line[k + 1 :]])
        lines += edits
    draw.shuffle(lines)
    sets = [{tuple(line[k : k + 5]) for k in range(56)} for line in lines]
    first = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and first[a] != first[b]:
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    docs = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id long, text string")
    banded = docs.selectExpr("doc_id wording", "struct(doc_id, 0 start) first", "array(7L) bands")
    found = connected_components(_similar_lines(docs, banded, 0.8), "wording", "leader").collect()
    assert {r.node: r.component for r in found} == {k: f for k, f in enumerate(first) if first.count(f) > 1}


def test_words_and_paragraph_starts_equal_a_plain_version():
    draw = random.Random(12)
    texts = ["".join(draw.choices("ab \n", k=draw.choice([0, 1, 30, 400, 3000]))).encode() for _ in range(60)]
    edges = np.cumsum([0, *map(len, texts)])
    places, hashes = hashed_words(b"".join(texts), edges)
    words = [w for text in texts for w in text.split()]
    assert len(places) == len(words) == len(hashes) and len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    starts = np.searchsorted(places, edges)
    shingles, wanted = shingle_hashes(np.random.default_rng(1).integers(0, 1 << 63, len(words)).astype(np.uint64)), set()
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        usable = shingles[a : max(b - 17, a)]
        for k in range(max(len(usable) - 31, 1) if len(usable) else 0):
            wanted.add(a + k + int(np.argmin(usable[k : k + 32])))
    assert set(paragraph_starts(shingles, starts, 18, 32).tolist()) == wanted
