import os
from hashlib import sha256

import pytest

from animelake.llm.manifest import build_manifest, check_documents, missing_nodes


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_path(digests, place):
    """The root of a list of leaves, and the nodes beside the way from one of them, with their side."""
    beside = []
    while len(digests) > 1:
        pair = digests[place - place % 2 : place - place % 2 + 2]
        beside += [(d, i < place % 2) for i, d in enumerate(pair) if i != place % 2]
        if len(pair) == 1:
            beside.append(("", False))
        digests, place = [digest("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)], place // 2
    return digests[0], beside


def plain_proofs(rows):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of (doc_id, source, lang, n_chars, text, received n_chars) rows."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(*r[:5]))):
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [plain_leaf(*r[:5]) for r in trees[lang]] for lang in langs}
    subroots = [plain_path(leaves[lang], 0)[0] for lang in langs]
    out = []
    for tree, lang in enumerate(langs):
        for place, row in enumerate(trees[lang]):
            subroot, low = plain_path(leaves[lang], place)
            root, high = plain_path(subroots, tree)
            end = plain_leaf(*row[:3], row[5], row[4])
            for other, left in low + high:
                end = digest(other + end if left else end + other)
            out.append((row[0], leaves[lang][place], subroot, root, digest("".join(d for d, _ in low + high)), end, end == root))
    return out


@pytest.mark.parametrize("levels", [3, 12])
def test_proofs_equal_those_of_one_list(spark, sf001, levels):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).selectExpr("*", "n_chars + int(doc_id % 5 = 0) AS received_n_chars")
    rows = [tuple(r) for r in docs.select("doc_id", "source", "lang", "n_chars", "text", "received_n_chars").collect()]
    made = build_manifest(docs, {"n_chars": "received_n_chars"}, levels)
    assert sorted(map(tuple, check_documents(made.leaves, made.nodes, levels).collect())) == sorted(plain_proofs(rows))


def test_some_documents_are_proved_alone(spark):
    rows = [(i, "s", ["de", "en", None][i % 3], i, f"text {i}", i) for i in range(40)]
    made = build_manifest(spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, tree long"))
    some = check_documents(made.leaves.where("doc_id IN (3, 4, 17, 39)"), made.nodes).collect()
    assert sorted(map(tuple, some)) == sorted(r for r in plain_proofs(rows) if r[0] in (3, 4, 17, 39))


def test_missing_nodes_are_the_fewest():
    assert missing_nodes(range(9), 9) == []
    assert missing_nodes([0], 1) == []
    assert missing_nodes([2, 3, 4], 9) == [(0, 5), (1, 0), (1, 3), (3, 1)]
    assert missing_nodes([8], 9) == [(3, 0)]


def test_odd_rows(spark, odd_documents, no_documents):
    odd = odd_documents.selectExpr("*", "nullif(source, 'src') AS lang", "length(text) AS n_chars")
    made = build_manifest(odd)
    rows = check_documents(made.leaves, made.nodes).collect()
    plain = [(*r, r[3]) for r in (tuple(r) for r in odd.select("doc_id", "source", "lang", "n_chars", "text").collect())]
    assert sorted((tuple(r) for r in rows if r.doc_id is not None)) == sorted(r for r in plain_proofs(plain) if r[0] is not None)
    assert len(rows) == len(plain) and all(r.verified for r in rows)
    none = build_manifest(no_documents.selectExpr("*", "source AS lang", "doc_id AS n_chars"))
    assert check_documents(none.leaves, none.nodes).count() == 0
