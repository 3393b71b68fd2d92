"""Quality rules and personal data against plain Python versions."""

import random
import re

from animelake.llm.personal_data import personal_data
from animelake.llm.quality import ablation, measurements, passes, rule_ledger


def slow_measurements(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {k for starts in at.values() if len(starts) > 1 for s in starts for k in range(s, s + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measurements_and_ledger(spark, odd_documents, no_documents):
    draw = random.Random(2)
    texts = [" ".join(draw.choices("ab", k=draw.randrange(60))) + draw.choice(["", "\nx\nx", " ###"]) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_documents.where("doc_id != 3").selectExpr("doc_id + 100", "text"))
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measurements(docs).collect()}
    assert found == {r.doc_id: slow_measurements(r.text) for r in docs.collect()}
    ledger = rule_ledger(docs).cache()
    short = {r.rule: (r.failed, r.only) for r in ablation(ledger, "base").collect()}["too_short"]
    assert short[0] == ledger.where("n_words < 20").count()
    assert short[1] == ledger.where("n_words < 20 and 100 * n_repeat_words <= 30 * n_words").count()
    assert ledger.where(~passes("base") & passes("v1")).count() == 0
    assert rule_ledger(no_documents).count() == 0


def test_personal_data(spark, odd_documents, no_documents):
    # All addresses and numbers are made up for the test.
    texts = [
        "write to joe.doe@site.example.org, or é a@b.c_x@d.org",
        "host 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        "call +1 (202) 555-0143 or phone (202) 555-0199 now",
        *["please call phone (212) 555-01%02d today" % i for i in range(30)],
        *["call phone +1 212 555 01%02d today" % i for i in range(60)],
        "mail ann (at) site (dot) org",
        "1" * 20_000 + " " + "a." * 20_000,
    ]
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    base = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.base] for r in rows}
    assert base[0] == ["joe.doe@site.example.org", "a@b.c", "_x@d.org"]
    assert base[1] == ["10.0.0.1", "1.2.3.4", "5.6.7.8"]
    assert base[2] == ["4111 1111 1111 1111"]
    assert base[3] == ["+1 (202) 555-0143"]
    assert base[len(texts) - 1] == []
    more = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows}
    assert all(set(base[i]) <= set(more[i]) for i in base)
    assert more[3] == ["+1 (202) 555-0143", "(202) 555-0199"]
    assert personal_data(odd_documents).count() == odd_documents.count() and personal_data(no_documents).count() == 0
