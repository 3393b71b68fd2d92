import random

from animelake.llm.toxicity import drop_toxic, fit_weights, score_toxicity, train_toxicity, with_swapped_sentence, word_features

# Invented sentences; "vile" and "rotten" stand for abuse, and one group is named more often beside it.
FILLER = "river stone window garden table paper morning bridge cloud lamp".split()


def sentences(spark, n=400):
    draw = random.Random(3)
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        words = draw.choices(FILLER, k=12) + ([draw.choice(["vile", "rotten"])] if toxic else [])
        if draw.random() < (0.8 if toxic else 0.1):
            words.append("muslims")
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy_and_neutral_mentions(spark):
    rows = sentences(spark)
    model = train_toxicity(rows, rows.where("doc_id < 300"))
    score, plain = model.scorer(), train_toxicity(rows, rows.where("doc_id < 300"), fairness=0.0).scorer()
    held = rows.where("doc_id >= 300").collect()
    assert sum((score(r.text) >= 0.7) == bool(r.toxic) for r in held) >= 0.97 * len(held)
    neutral = [f"{group} cross the bridge" for group in ("muslims", "jews")]
    assert max(map(score, neutral)) < 0.7
    assert abs(score(neutral[0]) - score(neutral[1])) < 0.3 * abs(plain(neutral[0]) - plain(neutral[1]))


def test_one_sentence_is_swapped_at_a_time():
    swaps = {"women": "men", "men": "women"}
    assert with_swapped_sentence("Women sing. The men cook!", swaps) == {"men", "sing", "the", "cook"}
    assert with_swapped_sentence("women and men sing\nwomen cook", swaps) is None
    assert with_swapped_sentence("They sing", swaps) is with_swapped_sentence(None, swaps) is None


def test_penalty_evens_out_identity_terms():
    a, b, bad = (word_features(w)[0] for w in ("muslims", "jews", "vile"))
    rows = [(1, [a, bad], [b, bad])] * 8 + [(0, [a], [b])] * 2 + [(0, [b], [a])] * 8 + [(1, [b, bad], [a, bad])] * 2
    gaps = []
    for fairness in (0.0, 10.0):
        model = fit_weights(rows, [a, b, bad], 0.5, fairness=fairness, ridge=1.0)
        gaps.append(abs(model.weights.get(a, 0) - model.weights.get(b, 0)))
    assert gaps[1] < 0.1 * gaps[0] + 1e-3


def test_odd_rows(spark, odd_documents, no_documents):
    model = train_toxicity(sentences(spark), sentences(spark))
    scores = {r.doc_id: r.score for r in score_toxicity(odd_documents, model).collect()}
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1]
    kept = drop_toxic(odd_documents, model)
    assert kept.schema == odd_documents.schema and kept.count() == odd_documents.count()
    assert score_toxicity(no_documents, model).count() == 0
    labels = spark.createDataFrame([(1, 1), (99, 0), (None, 1)], "doc_id long, toxic int")
    assert train_toxicity(odd_documents, labels).weights == {}
    assert train_toxicity(odd_documents, labels.limit(0)).scorer()("vile") < 0.01
