"""Personal data found by weak supervision: e-mail and IP addresses, card and phone numbers.

Strict patterns give spans that are always reported.  Looser forms, such as
``joe (at) site (dot) org`` or a phone number without its country, are only
candidates.  Labelers vote on all candidates: whether the strict pattern and
its checks hold, whether a gazetteer knows a part of the value, whether the
words before it announce such a value, and whether it stands alone.
Expectation-maximisation estimates how reliable each labeler is and how likely
each candidate is real; a logistic span classifier trained on those estimates
then decides about the loose forms.

Candidates that look alike to labelers and classifier are counted together, so
the estimates rest on all documents while at most ``len(KINDS) * 2**9`` counts
reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.llm.storage import read_documents, stored

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_AT, _DOT = r" ?[(\[]at[)\]] ?", r"(?: ?[(\[]dot[)\]] ?|\.)"


@dataclass(frozen=True)
class Kind:
    """How one kind is found.

    ``pattern`` matches the strict form or, where there is one, the loose form,
    told apart by ``loose``.  Quantifiers are possessive and a match starts
    where a run of its characters does, so a long run costs one look, not one
    for each start.  ``known`` is the gazetteer and ``cues`` are announcing words.
    """

    name: str
    pattern: str
    check: str
    known: str
    cues: str
    loose: str = "false"


_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_DOUBLED = f"cast(substr({_DIGITS}, -i, 1) as int) * (2 - i % 2)"
_LUHN = f"aggregate(sequence(1, length({_DIGITS})), 0, (s, i) -> s + {_DOUBLED} - if({_DOUBLED} > 9, 9, 0)) % 10 = 0"

KINDS = (
    Kind(
        "email",
        rf"(?:(?<!{_LOCAL})|\G)(?:{_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++|{_LOCAL}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++(?!{_LOCAL}*+@))",
        "true",
        r"(?i)[.) \]](?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$",
        r"mail|contact|write|kontakt|courriel|correo",
        "instr(m, '@') = 0",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(m, '[.]'), p -> length(trim(leading '0' from p)) <= 3 and cast(right(p, 3) as int) <= 255)",
        r"^(?:10|127|172|192)\.",
        r"\bip\b|host|server|address|adresse|from",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"length({_DIGITS}) between 13 and 19 and {_LUHN}",
        r"^(?:4|5[1-5]|3[47]|6011|65)",
        r"card|visa|credit|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]|(?<![0-9A-Za-z+.(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
        f"length({_DIGITS}) between 9 and 15",
        r"^(?:\+(?:1|33|34|44|49)|\(?[2-9][0-9]{2}\)?)(?![0-9])",
        r"phone|tel|call|mobile|fax|telefon|appel|llam",
        "left(m, 1) != '+'",
    ),
)
#: What the labelers say of a candidate, and what else the classifier looks at.
VOTES = ("strict", "known", "announced", "alone")
SHAPES = ("long", "spaced", "bracketed", "dotted")
#: Characters before a candidate in which announcing words are looked for.
CONTEXT = 30


def _candidates(number: int, kind: Kind) -> Column:
    """All matches of a kind with their place, votes and shape, from ``hits`` and the ``gaps`` around them.

    Splitting a text by the pattern gives the stretches between the matches, so
    their lengths and those of the matches add up to positions in code points.
    """
    fields = {
        "kind": str(number),
        "size": "length(m)",
        "gap": "length(get(gaps, k))",
        "loose": kind.loose,
        "strict": f"not {kind.loose} and {kind.check}",
        "known": f"m rlike r'{kind.known}'",
        "announced": f"lower(right(get(gaps, k), {CONTEXT})) rlike r'{kind.cues}'",
        "alone": r"not (right(get(gaps, k), 1) rlike r'[\w]' or left(get(gaps, k + 1), 1) rlike r'[\w]')",
        "long": "length(m) > 15",
        "spaced": "instr(m, ' ') > 0",
        "bracketed": r"m rlike r'[(\[]'",
        "dotted": "instr(m, '.') > 0",
    }
    found = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return F.expr(f"transform(hits, (m, k) -> named_struct({found}))")


def _placed(found: str) -> str:
    """SQL that gives each match its ``start`` and ``end`` by adding up lengths."""
    kept = ", ".join(f"'{name}', c.{name}" for name in ("kind", "loose", *VOTES, *SHAPES))
    place = f"named_struct('start', cast(s.at + c.gap as bigint), 'end', cast(s.at + c.gap + c.size as bigint), {kept})"
    kinds = ", ".join(f"{name}:boolean" for name in ("loose", *VOTES, *SHAPES))
    empty = f"cast(array() as array<struct<start:bigint,end:bigint,kind:int,{kinds}>>)"
    step = f"named_struct('at', s.at + c.gap + c.size, 'out', concat(s.out, array({place})))"
    return f"aggregate({found}, named_struct('at', 0L, 'out', {empty}), (s, c) -> {step}, s -> s.out)"


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, the candidates of every row by kind and start; a null text has none."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for number, kind in enumerate(KINDS):
        rows = rows.withColumn("hits", F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)))
        rows = rows.withColumn("gaps", F.when(F.size("hits") > 0, F.split("text", kind.pattern, -1)))
        rows = rows.withColumn("found", _candidates(number, kind)).withColumn(kind.name, F.expr(_placed("found"))).drop("hits", "gaps", "found")
    return rows.select("doc_id", F.concat(*(F.col(kind.name) for kind in KINDS)).alias("spans"))


def reliabilities(groups: list[tuple[tuple[bool, ...], int]], rounds: int = 50) -> tuple[list[float], list[tuple[float, float]]]:
    """Expectation-maximisation over groups of equal votes, each with its number of candidates.

    Returns the probability that a candidate is real for each group, and for
    each labeler how often it votes for real and for false candidates.  Ten
    imagined votes keep a labeler that was never contradicted from certainty.
    """
    real = [(1 + 8 * sum(votes) / len(votes)) / 10 for votes, _ in groups]
    rates: list[tuple[float, float]] = []
    for _ in range(rounds):
        yes = sum(p * n for p, (_, n) in zip(real, groups))
        no = sum((1 - p) * n for p, (_, n) in zip(real, groups))
        rates = [
            (
                (8 + sum(p * n for p, (v, n) in zip(real, groups) if v[k])) / (10 + yes),
                (2 + sum((1 - p) * n for p, (v, n) in zip(real, groups) if v[k])) / (10 + no),
            )
            for k in range(len(VOTES))
        ]
        prior = math.log((yes + 1) / (no + 1))
        odds = [prior + sum(math.log(a / b) if v else math.log((1 - a) / (1 - b)) for v, (a, b) in zip(votes, rates)) for votes, _ in groups]
        real = [1 / (1 + math.exp(-max(-50.0, min(50.0, o)))) for o in odds]
    return real, rates


def train_classifier(rows: list[tuple[list[float], float, int]], steps: int = 300) -> list[float]:
    """Logistic weights, the bias last, for rows of features, probability and number of candidates."""
    total = sum(n for *_, n in rows) or 1
    weights = [0.0] * (len(rows[0][0]) + 1 if rows else 1)
    for _ in range(steps):
        slopes = [0.001 * w for w in weights]
        for features, p, n in rows:
            error = (1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, [*features, 1.0])))) - p) * n / total
            slopes = [s + error * x for s, x in zip(slopes, [*features, 1.0])]
        weights = [w - 2 * s for w, s in zip(weights, slopes)]
    return weights


def span_classifier(candidates: DataFrame) -> dict[str, list[float]]:
    """The classifier's weights for each kind, trained on the candidates of all documents."""
    looks = [F.col(f"c.{name}").alias(name) for name in ("kind", "loose", *VOTES, *SHAPES)]
    alike = candidates.select(F.explode("spans").alias("c")).select(*looks).groupBy("kind", "loose", *VOTES, *SHAPES).count().collect()
    models = {}
    for number, kind in enumerate(KINDS):
        own = sorted((r for r in alike if r["kind"] == number), key=lambda r: tuple(r))
        real, _ = reliabilities([(tuple(r[v] for v in VOTES), r["count"]) for r in own])
        # The strict vote is left out: it would only repeat that a form is loose.
        models[kind.name] = train_classifier([([float(r[x]) for x in VOTES[1:] + SHAPES], p, r["count"]) for r, p in zip(own, real)])
    return models


def personal_data(docs: DataFrame, sure: float = 0.9) -> DataFrame:
    """Personal data in every row: ``doc_id``, ``base`` and ``spans``.

    Both are arrays of ``kind``, ``start`` and ``end`` (code points, the end
    exclusive), by kind as listed in ``KINDS`` and start.  ``base`` has the
    strict spans and ``spans`` adds loose ones that the classifier holds for
    real with a probability of at least ``sure``.  Null and empty texts have
    none, and repeated rows keep their own row each.
    """
    candidates = stored(candidate_spans(docs), "personal-data")
    models = span_classifier(candidates)
    edge = math.log(sure / (1 - sure))
    names = F.array(*(F.lit(kind.name) for kind in KINDS))

    def odds(c: Column, weights: list[float]) -> Column:
        return sum((F.lit(w) * c[x].cast("double") for w, x in zip(weights, VOTES[1:] + SHAPES)), F.lit(weights[-1]))

    def real(c: Column) -> Column:
        held = F.lit(False)
        for number, kind in enumerate(KINDS):
            if kind.loose != "false" and len(models[kind.name]) > 1:
                held = held | ((c["kind"] == number) & (odds(c, models[kind.name]) >= edge))
        return c["strict"] | (c["loose"] & held)

    def named(c: Column) -> Column:
        return F.struct(F.get(names, c["kind"]).alias("kind"), c["start"].alias("start"), c["end"].alias("end"))

    return candidates.select(
        "doc_id",
        F.transform(F.filter("spans", lambda c: c["strict"]), named).alias("base"),
        F.transform(F.filter("spans", real), named).alias("spans"),
    )


def joined_spans(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the places of personal data in all documents."""
    found = personal_data(read_documents(spark, folder))
    counts = [F.expr(f"size(filter(base, c -> c.kind = '{kind.name}'))").cast("long").alias(f"n_{kind.name}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans("base"), 256).alias("base_sha256"), joined_spans("spans").alias("spans"))
