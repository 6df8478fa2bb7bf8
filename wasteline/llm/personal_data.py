"""Finds personal data by rules and by a classifier that learns from disagreeing labelers.

Mail addresses, IP addresses, card and phone numbers follow fixed rules. For whatever else holds digits
or an @ sign, labelers built on patterns, word lists and context vote or abstain. Expectation
maximisation estimates how reliable each labeler is from how often they agree, without labelled data,
and a logistic classifier over the shape of a span learns from the resulting probabilities.

Texts are processed by Spark SQL functions only. The driver sees counts per combination of votes and
shape, whose number is bounded by the labelers and features, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules in the order in which spans are listed. A run of characters is tried once, from its start or
#: from where the last match ended, so long runs take linear time.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = "secret"

_EDGE = r"\s\"'(),;<>\[\]{}"
#: A stretch without white space, quotes or brackets that holds a digit or an @ sign.
CANDIDATE = rf"(?<![^{_EDGE}])[^{_EDGE}0-9@]*+[0-9@][^{_EDGE}]*+"

CREDENTIAL_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key", "akia", "ghp_", "sk-", "bearer")
CONTEXT_WORDS = ("mail", "phone", "tel", "call", "card", "password", "key", "token", "secret", "login", "account", "contact")


#: Matches whose positions are summed up in one go; longer lists are put together from such blocks.
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans_of(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value, before); offsets count code points, `before`
    is the text since the match before."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    def blocks(found: Column) -> Column:
        last = F.floor(F.greatest(F.size(found) - 1, F.lit(0)) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.aggregate(F.slice(found, i * BLOCK + 1, BLOCK), none, add))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value"), s["before"].alias("before")))

    def joined(parts: Column) -> Column:
        behind = lambda i: F.aggregate(F.slice(parts, 1, i), F.lit(0), lambda total, part: total + part["at"])
        return F.flatten(F.transform(parts, lambda part, i: _with(behind(i), lambda by: moved(part, by))))

    found = F.filter(pairs, lambda p: p["value"].isNotNull())
    return F.coalesce(_with(_with(found, blocks), joined), F.array().cast(_SPANS))


_SPANS = "array<struct<start: int, end: int, value: string, before: string>>"


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4]\d|1?\d?\d)(\.0*(25[0-5]|2[0-4]\d|1?\d?\d)){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _any_word(words: tuple[str, ...]) -> str:
    return "(?i)(?:" + "|".join(words) + ")"


def _votes(value: Column, before: Column) -> list[Column]:
    """1: personal or secret, 0: harmless, -1: abstains. Pattern, word-list and context labelers."""
    vote = lambda test, label: F.when(test, label).otherwise(-1)
    return [
        vote(value.rlike(r"^(?:AKIA[0-9A-Z]{16}|[A-Za-z_]+[=:]\S{8,}|\S+@\S+\.\S+)$"), 1),
        vote(value.rlike(r"^(?=\S*[0-9])(?=\S*[A-Za-z])[A-Za-z0-9_/+=-]{16,}$"), 1),
        vote(value.rlike(_any_word(CREDENTIAL_WORDS)), 1),
        vote(before.rlike(_any_word(CONTEXT_WORDS) + r"\W*$"), 1),
        vote(value.rlike(r"^[^A-Za-z]?[0-9]{1,3}(?:[.,:/-]?[0-9]{1,4})*\W?\w{0,3}$"), 0),
        vote(F.length(value) < 8, 0),
    ]


def _shape(value: Column) -> list[Column]:
    return [
        F.length(value) >= 12,
        F.length(value) >= 20,
        value.rlike("[A-Za-z]") & value.rlike("[0-9]"),
        value.rlike("^[A-Z0-9]+$"),
        value.rlike("[=:@]"),
        F.length(F.regexp_replace(value, "[^0-9]", "")) * 3 >= F.length(value),
        value.rlike(_any_word(CREDENTIAL_WORDS)),
    ]


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights over the shape features; without weights nothing is a secret."""

    bias: float
    weights: tuple[float, ...]

    def accepts(self, value: Column) -> Column:
        score = F.lit(self.bias)
        for weight, feature in zip(self.weights, _shape(value)):
            score = score + F.when(feature, weight).otherwise(0.0)
        return score > 0


def _candidates(text: Column) -> Column:
    trimmed = lambda s: F.regexp_replace(s["value"], r"[.:!?]+$", "")
    return F.filter(
        F.transform(
            F.when(text.rlike("[0-9@]"), spans_of(text, CANDIDATE)).otherwise(F.array().cast(_SPANS)),
            lambda s: F.struct(
                s["start"].alias("start"), (s["start"] + F.length(trimmed(s))).alias("end"), trimmed(s).alias("value"), s["before"].alias("before")
            ),
        ),
        lambda s: s["end"] > s["start"],
    )


def reliabilities(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Share of positives, and per labeler how likely each vote is for (harmless, personal) spans."""
    total = sum(n for _, n in counts)
    belief = [0.5 + 0.45 * (v.count(1) > v.count(0)) - 0.45 * (v.count(1) < v.count(0)) for v, _ in counts]
    prior, tables = 0.5, []
    for _ in range(rounds):
        positive = sum(b * n for b, (_, n) in zip(belief, counts))
        prior = (positive + 1) / (total + 2)
        tables = []
        for k in range(len(counts[0][0])):
            votes = {v: [0.1, 0.1] for v in (-1, 0, 1)}
            for b, (v, n) in zip(belief, counts):
                votes[v[k]][0] += (1 - b) * n
                votes[v[k]][1] += b * n
            tables.append({v: (no / (total - positive + 0.3), yes / (positive + 0.3)) for v, (no, yes) in votes.items()})
        belief = [posterior(v, prior, tables) for v, _ in counts]
    return prior, tables


def posterior(votes: tuple[int, ...], prior: float, tables: list[dict[int, tuple[float, float]]]) -> float:
    odds = math.log(prior / (1 - prior)) + sum(math.log(t[v][1] / t[v][0]) for t, v in zip(tables, votes))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def fit_classifier(docs: DataFrame) -> SpanClassifier:
    """Learns from all candidate spans of `docs` (column text)."""
    spans = docs.select(F.explode(_candidates(F.col("text"))).alias("s"))
    votes, shape = _votes(F.col("s.value"), F.col("s.before")), _shape(F.col("s.value"))
    seen = spans.groupBy(F.array(*votes).alias("votes"), F.array(*shape).alias("shape")).count().orderBy("votes", "shape").collect()
    if not seen:
        return SpanClassifier(-1.0, ())
    prior, tables = reliabilities([(tuple(r["votes"]), r["count"]) for r in seen])
    rows = [(r["shape"], posterior(tuple(r["votes"]), prior, tables), r["count"]) for r in seen]
    total, weights = sum(n for *_, n in rows), [0.0] * (len(rows[0][0]) + 1)
    for _ in range(400):
        slope = [0.001 * w for w in weights]
        for features, target, n in rows:
            x = [1.0, *map(float, features)]
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(w * f for w, f in zip(weights, x))))))
            for i, f in enumerate(x):
                slope[i] += (p - target) * f * n / total
        weights = [w - 1.0 * s for w, s in zip(weights, slope)]
    return SpanClassifier(weights[0], tuple(weights[1:]))


def personal_spans(text: Column, classifier: SpanClassifier) -> Column:
    """All spans as (kind, start, end): those of the rules by kind and start, then what the classifier adds
    outside of them. A null text has none."""
    kinds = [_ruled(text, kind) for kind in RULES]
    return F.when(text.rlike("[0-9@]"), F.concat(*kinds, _added(text, classifier))).otherwise(F.array().cast(FOUND))


FOUND = "array<struct<kind: string, start: int, end: int>>"


def _span(kind: str, s: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def _ruled(text: Column, kind: str) -> Column:
    return F.transform(F.filter(spans_of(text, RULES[kind]), lambda s: _passes(kind, s["value"])), lambda s: _span(kind, s))


def _added(text: Column, classifier: SpanClassifier) -> Column:
    return F.transform(F.filter(_candidates(text), lambda s: classifier.accepts(s["value"])), lambda s: _span(SECRET, s))


def without_overlaps(spans: Column) -> Column:
    """Drops the classifier's spans that touch a rule's span."""
    ruled = F.filter(spans, lambda s: s["kind"] != SECRET)
    return F.filter(spans, lambda s: (s["kind"] != SECRET) | ~F.exists(ruled, lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"])))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """`row` (the document's columns as a struct) and `spans`. The classifier is fitted to `docs` if none is given."""
    classifier = classifier or fit_classifier(docs)
    found = docs.select(F.struct("*").alias("row")).withColumn("spans", personal_spans(F.col("row.text"), classifier))
    return found.select("row", without_overlaps(F.col("spans")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """`text` with every span replaced by its kind in angle brackets; overlapping spans become one."""

    def merge(out: Column, s: Column) -> Column:
        last = F.element_at(out, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        met = F.when(F.size(out) > 0, s["start"] < last["end"]).otherwise(False)
        return F.when(met, F.concat(F.slice(out, 1, F.size(out) - 1), F.array(joined))).otherwise(F.concat(out, F.array(s)))

    kind = "array<struct<start: int, end: int, kind: string>>"
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    apart = F.aggregate(ordered, F.array().cast(kind), merge)
    ends = F.concat(F.array(F.lit(0)), F.transform(apart, lambda s: s["end"]))
    pieces = F.transform(
        F.arrays_zip(ends.alias("at"), apart.alias("next")),
        lambda p: F.when(
            p["next"].isNotNull(),
            F.concat(F.substring(text, p["at"] + 1, p["next"]["start"] - p["at"]), F.lit("<"), p["next"]["kind"], F.lit(">")),
        ).otherwise(F.substring(text, p["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Spans and counts per kind of all `documents`."""
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in RULES]
    ruled = F.filter("spans", lambda s: s["kind"] != SECRET)
    return found.select("row.doc_id", *counts, F.sha2(_listed(ruled), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
