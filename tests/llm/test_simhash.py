import random
import re

import pytest
import xxhash

from animelake.llm.simhash import BITS, close_fingerprints, covering_masks, drop_near_copies, fingerprint, simhash_classes


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_bit_by_bit_majority():
    for text in ("One", "one two", "a b c", "the cat sat on the mat and the cat sat on the mat", "é Ü x y"):
        assert fingerprint(text) == slow_fingerprint(text)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_masks_cover_every_pair_within_the_radius(max_bits):
    masks = [m % (1 << BITS) for m in covering_masks(max_bits)]
    for i in range(BITS):
        for j in range(i, BITS) if max_bits == 2 else [i]:
            assert any(not m & ((1 << i) | (1 << j)) for m in masks)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_what_brute_force_connects(spark, max_bits):
    draw = random.Random(5)
    centre = draw.getrandbits(63)
    prints = {draw.getrandbits(63) for _ in range(200)} | {centre ^ (1 << draw.randrange(40)) ^ (1 << draw.randrange(40)) for _ in range(150)}
    links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "bits long"), max_bits).collect()

    def classes(edges):
        root = {p: p for p in prints}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in edges:
            root[find(a)] = find(b)
        groups = {}
        for p in prints:
            groups.setdefault(find(p), set()).add(p)
        return {frozenset(g) for g in groups.values()}

    assert classes((r.a, r.b) for r in links) == classes((a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits)


def test_odd_rows(odd_documents, no_documents):
    rows = simhash_classes(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    classes = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[4] == 3
    kept = drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 3, 5, 6, 7, 8]
    assert simhash_classes(no_documents).count() == 0
