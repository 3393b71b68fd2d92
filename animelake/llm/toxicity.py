"""A counterfactually regularised toxicity classifier for whole documents.

The classifier is a logistic regression on the presence of words and of their
leading letters, which stand in for stems.  Texts in which a group of people is
named are toxic more often than others, so a plain fit learns to distrust the
names themselves.  Here each labelled sentence that names a group is paired with
a copy that names another group instead, and the fit pays for every difference
between the two scores; neutral mentions then no longer raise a score.

Features are counted and selected on Spark.  The fit itself runs on at most
``per_class`` documents of either label, a few selected features for each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.llm.storage import read_documents, stored
from animelake.session import table_path

#: Neutral terms for groups of people; those of one line can replace each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "natives", "refugees", "citizens"),
    ("old", "young"),
    ("deaf", "blind", "disabled"),
    ("frauen", "männer"),
    ("christen", "muslime", "juden"),
    ("femmes", "hommes"),
    ("chrétiens", "musulmans", "juifs"),
    ("mujeres", "hombres"),
    ("cristianos", "musulmanes", "judíos"),
)
STEM_LENGTHS = (4, 5, 6)
#: Words whose features a task remembers at most.
REMEMBERED_WORDS = 500_000

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?\n]+")


def next_terms(groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> dict[str, str]:
    """For each identity term the one that replaces it: the next of its group."""
    return {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}


def word_features(word: str) -> list[int]:
    """Hashes of a lower-case word and of its leading letters."""
    forms = [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) >= n)]
    return [zlib.crc32(form.encode("utf-8", "surrogatepass")) for form in forms]


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def with_swapped_sentence(text: str | None, swaps: dict[str, str]) -> set[str] | None:
    """The words of a text after the first sentence whose swapped identity terms make a difference; None without one."""
    sentences = [words_of(sentence) for sentence in _SENTENCE_END.split(text or "")]
    holding = Counter(word for words in sentences for word in words)
    for words in sentences:
        named = words & swaps.keys()
        new = {swaps[word] for word in named}
        gone = {word for word in named - new if holding[word] == 1}
        if gone or new - holding.keys():
            return (holding.keys() - gone) | new
    return None


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature hash; ``score`` is the estimated probability that a text is toxic."""

    weights: dict[int, float]
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A scoring function that remembers which words carry weight."""
        weights = self.weights

        @lru_cache(maxsize=REMEMBERED_WORDS)
        def carried(word: str) -> tuple[int, ...]:
            return tuple(f for f in word_features(word) if f in weights)

        def score(text: str | None) -> float:
            found = set().union(*map(carried, words_of(text)))
            total = self.bias + sum(weights[f] for f in sorted(found))
            return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

        return score


def fit_weights(
    rows: list[tuple[int, list[int], list[int]]],
    features: list[int],
    toxic_share: float,
    ridge: float = 0.05,
    fairness: float = 1.0,
    steps: int = 400,
) -> ToxicityModel:
    """Fit the regression to ``rows`` of label, features, and features after the swap of identity terms.

    The loss is the mean log loss, each class weighted by its share among all
    labelled documents, plus ``ridge`` times half the squared
    weights per row and ``fairness`` times the mean squared change of the log-odds under the swap.
    """
    place = {f: i for i, f in enumerate(features)}
    y = np.array([label for label, _, _ in rows], dtype=float)
    weight = np.where(y == 1, toxic_share / max(y.mean(), 1e-9), (1 - toxic_share) / max(1 - y.mean(), 1e-9))
    row = np.array([i for i, (_, own, _) in enumerate(rows) for _ in own], dtype=np.int64)
    col = np.array([place[f] for _, own, _ in rows for f in own], dtype=np.int64)
    moved = [(i, place[f], sign) for i, (_, own, other) in enumerate(rows) for fs, sign in ((set(other) - set(own), 1.0), (set(own) - set(other), -1.0)) for f in fs]
    m_row, m_col, m_sign = (np.array(c) for c in zip(*moved)) if moved else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    n, k = len(rows), len(features)
    w, bias = np.zeros(k + 1), k
    first, second = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):
        logits = np.bincount(row, weights=w[col], minlength=n) + w[bias]
        error = weight * (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - y) / n
        change = np.bincount(m_row, weights=m_sign * w[m_col], minlength=n)
        slope = np.append(np.bincount(col, weights=error[row], minlength=k), error.sum())
        slope[:k] += ridge * w[:k] / n + 2 * fairness / n * np.bincount(m_col, weights=m_sign * change[m_row], minlength=k)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({f: float(w[i]) for i, f in enumerate(features) if abs(w[i]) > 1e-6}, float(w[bias]))


def _sample(labels: DataFrame, per_class: int) -> DataFrame:
    """The ``per_class`` labelled ids of either class that come first in hash order."""
    mixed = F.xxhash64("doc_id")
    parts = [labels.where(F.col("toxic") == label).orderBy(mixed, "doc_id").limit(per_class) for label in (0, 1)]
    return parts[0].union(parts[1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 6000,
    max_features: int = 1000,
    groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    fairness: float = 1.0,
) -> ToxicityModel:
    """Train on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    ``per_class`` bounds the documents of either class that are read for the
    fit and ``max_features`` the features that it weighs, which also never
    outnumber the rarer class, so that few labels give a simple model.  Labels that are null
    or belong to no document are ignored, and a document labelled both ways counts once for each.  Without labelled documents of both
    classes the score of every text is the share of toxic labels, or 0 without any.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)").distinct()
    toxic, known = labels.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    share = toxic / known if known else 0.0
    constant = ToxicityModel({}, float(np.log(share / (1 - share))) if 0 < share < 1 else 500.0 if share else -500.0)
    if not 0 < share < 1:
        return constant
    chosen = F.broadcast(_sample(labels, per_class))  # at most 2 * per_class rows of two numbers
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id").select("toxic", "text")
    sample = stored(texts, "toxicity")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list[int]] = {}
        features = lru_cache(maxsize=REMEMBERED_WORDS)(word_features)
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for feature in set().union(*map(features, words_of(text.as_py()))):
                    seen.setdefault(feature, [0, 0])[label] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.int64()), *(pa.array([v[k] for v in seen.values()], pa.int64()) for k in (0, 1))], ["feature", "clean", "toxic"]
        )

    counts = sample.mapInArrow(counted, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return constant
    clean_rate = (F.col("clean") + 0.5) / (sizes.get(0, 0) + 1)
    toxic_rate = (F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)
    telling = F.abs(toxic_rate - clean_rate) * F.abs(F.log(toxic_rate / clean_rate))
    best = counts.where("clean + toxic > 1").orderBy(telling.desc(), "feature").limit(min(max_features, *sizes.values()))
    swaps = next_terms(groups)
    features = sorted({r.feature for r in best.select("feature").collect()}.union(*map(word_features, swaps)))
    held = frozenset(features)

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept(words: set[str]) -> list[int]:
            return sorted({f for w in words for f in word_features(w) if f in held})

        for batch in batches:
            texts = batch.column(1).to_pylist()
            own, swapped = [kept(words_of(text)) for text in texts], [with_swapped_sentence(text, swaps) for text in texts]
            other = [None if words is None else kept(words) for words in swapped]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, kind), pa.array(other, kind)], ["toxic", "own", "other"])

    rows = sample.mapInArrow(selected, "toxic int, own array<long>, other array<long>").collect()
    rows = sorted((r.toxic, r.own, r.own if r.other is None else r.other) for r in rows)
    return fit_weights(rows, features, share, fairness=fairness)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text; a null text counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept from training: a third of all, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model trained on the labelled documents of a folder, without the held-out third."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out())
    return train_toxicity(read_documents(spark, folder), labels)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows whose text scores below ``threshold``; all columns stay."""

    place = docs.columns.index("text")

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([score(t.as_py()) < threshold for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(rated, docs.schema)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; 0.7 or more is predicted toxic."""
    scores = score_toxicity(read_documents(spark, folder), toxicity_model(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
