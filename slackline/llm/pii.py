"""Personal data in text, found by several weak labelers that check each other.

Patterns propose candidate spans.  Three labelers vote yes, no or nothing on
each: *format* (checksums and value ranges), *gazetteer* (calling codes, card
issuer digits, reserved addresses, mail domain endings) and *context* (words
just before the span).  Expectation-maximisation over the counts of vote
patterns estimates how reliable each labeler is, without labelled data, and
the resulting probabilities train a logistic span classifier.

Spans that satisfy a base kind's full definition are always reported.  The
classifier decides on the rest: card-like numbers whose checksum fails and
telephone numbers without a country code.

All work on text is DataFrame expressions; the driver only sees counts of vote
and feature patterns, of which there are a few hundred at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.spans import find_spans, span_list
from slackline.llm.text import documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "local_phone")

#: A run is entered at its start or where the last match ended, so long runs cost linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+)(.-])(?<![0-9+)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])",
}
LONG_NUMBER = r"[0-9](?:[\x20-]?[0-9]){11}"
_BYTE = r"0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"
CONTACT_WORDS = r"(?i)\b(?:phone|tel|telephone|mobile|cell|fax|call|mail|e-mail|contact|card|visa|address|customer|whatsapp)\b"
REFERENCE_WORDS = r"(?i)\b(?:isbn|issn|doi|order|invoice|version|part|serial|model|figure|table|id|ref)\b"
MAIL_ENDINGS = r"(?i)\.(?:com|org|net|edu|gov|info|biz|io|eu|uk|de|fr|es|it|nl|ch|at|be|pl|se|us|ca|au|jp|cn|in|br|mx)$"
CALLING_CODES = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-9][0-9]|3[578][0-9]|42[0-9]|9[679][0-9])"
RESERVED_IP = r"^(?:0|10|127|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01])|22[4-9]|2[345][0-9])\."
FEATURES = ("format", "gazetteer", "context", "separated", *KINDS)


def _candidate(kind: str, x: Column, valid: Column) -> Column:
    digits = F.regexp_replace(x["hit"], "[^0-9]", "")
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    same = digits.rlike(r"^(.)\1*$")
    gazetteer = {
        "email": vote(x["hit"].rlike(MAIL_ENDINGS), F.lit(False)),
        "ip": vote(~x["hit"].rlike(RESERVED_IP), x["hit"].rlike(RESERVED_IP)),
        "phone": vote(x["hit"].rlike(CALLING_CODES), ~x["hit"].rlike(CALLING_CODES)),
        "local_phone": vote(digits.rlike("^[2-9]..[2-9]"), digits.rlike("^[01]")),
    }.get(kind, vote(digits.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6[05])"), digits.rlike("^[01789]")))
    return F.struct(
        x["start"].alias("start"),
        x["end"].alias("end"),
        valid.alias("valid"),
        (F.lit(0) if kind == "local_phone" else vote(valid & ~same, ~valid | same)).alias("format"),
        gazetteer.alias("gazetteer"),
        vote(x["lead"].rlike(CONTACT_WORDS), x["lead"].rlike(REFERENCE_WORDS)).alias("context"),
        x["hit"].rlike(r"[\x20().-]").cast("int").alias("separated"),
    )


def candidates(text: Column) -> dict[str, Column]:
    """Candidate spans of each kind with their votes; ``valid`` marks those the base definition accepts."""

    digits = text.rlike("[0-9]")
    needs = dict.fromkeys(PATTERNS, digits) | {"email": text.contains("@"), "phone": text.contains("+") & digits}

    def of(kind: str, valid: Callable[[Column], Column]) -> Column:
        return F.transform(find_spans(text, PATTERNS[kind], before=40, needs=needs[kind]), lambda x: _candidate(kind, x, valid(x)))

    def count(x: Column) -> Column:
        return F.char_length(F.regexp_replace(x["hit"], "[^0-9]", ""))

    luhn = lambda x: F.call_function("luhn_check", F.regexp_replace(x["hit"], "[^0-9]", ""))
    runs = F.filter(find_spans(text, PATTERNS["card"], before=40, needs=digits & text.rlike(LONG_NUMBER)), lambda x: count(x).between(12, 19))
    return {
        "email": of("email", lambda x: F.lit(True)),
        "ip": F.filter(of("ip", lambda x: x["hit"].rlike(_IP)), lambda x: x["valid"]),
        "card": F.transform(F.filter(runs, luhn), lambda x: _candidate("card", x, F.lit(True))),
        "phone": F.filter(of("phone", lambda x: count(x).between(9, 15)), lambda x: x["valid"]),
        "account": F.transform(F.filter(runs, lambda x: ~luhn(x)), lambda x: _candidate("account", x, F.lit(False))),
        "local_phone": of("local_phone", lambda x: F.lit(False)),
    }


@dataclass(frozen=True)
class SpanModel:
    """A logistic classifier of candidate spans; without weights it accepts none."""

    weights: dict[str, float]
    intercept: float = -1.0

    def accepts(self, kind: str, x: Column) -> Column:
        score = F.lit(self.intercept + self.weights.get(kind, 0.0))
        for name in ("format", "gazetteer", "context", "separated"):
            score = score + x[name] * F.lit(self.weights.get(name, 0.0))
        return score > 0


def label_reliability(counts: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> list[float]:
    """Probability that a span with each vote pattern is personal data.

    ``counts`` pairs vote patterns (1 yes, -1 no, 0 nothing) with their number.
    The two-class model has one rate per labeler, class and vote.
    """
    votes = (-1, 0, 1)
    belief = [1 / (1 + math.exp(-1.5 * sum(pattern))) for pattern, _ in counts]
    for _ in range(rounds):
        rates = {}
        for side in (0, 1):
            weight = [n * (b if side else 1 - b) for (_, n), b in zip(counts, belief)]
            total = sum(weight)
            rates[side, "prior"] = (total + 1) / (sum(n for _, n in counts) + 2)
            for k in range(len(counts[0][0])):
                for v in votes:
                    # one imagined right vote more than wrong ones keeps the classes from swapping
                    smooth = 2.0 if v == (1 if side else -1) else 1.0
                    own = sum(w for w, (pattern, _) in zip(weight, counts) if pattern[k] == v)
                    rates[side, k, v] = (own + smooth) / (total + 4)
        belief = []
        for pattern, _ in counts:
            odds = math.log(rates[1, "prior"] / rates[0, "prior"])
            odds += sum(math.log(rates[1, k, v] / rates[0, k, v]) for k, v in enumerate(pattern))
            belief.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return belief


def fit_span_model(texts: DataFrame, text: str = "text") -> SpanModel:
    """Learn labeler reliabilities and the span classifier from the candidates of all texts."""
    found = candidates(F.col(text))

    def named(kind: str, spans: Column) -> Column:
        votes = ("format", "gazetteer", "context", "separated")
        return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), *[x[v].alias(v) for v in votes]))

    patterns = (
        texts.select(F.explode(F.concat(*[named(k, spans) for k, spans in found.items()])).alias("x"))
        .groupBy("x.kind", "x.format", "x.gazetteer", "x.context", "x.separated")
        .count()
        .collect()
    )
    if not patterns:
        return SpanModel({})
    belief = label_reliability([((r["format"], r["gazetteer"], r["context"]), r["count"]) for r in patterns])
    rows = []
    for r, b in zip(patterns, belief):
        values = [float(r[c]) for c in ("format", "gazetteer", "context", "separated")]
        values += [float(r["kind"] == k) for k in KINDS]
        rows += [(*values, 1.0, r["count"] * b + 1e-6), (*values, 0.0, r["count"] * (1 - b) + 1e-6)]
    table = texts.sparkSession.createDataFrame(rows, [*FEATURES, "label", "weight"])
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(data.coalesce(1))
    return SpanModel(dict(zip(FEATURES, (float(w) for w in model.coefficients))), float(model.intercept))


def personal_spans(text: Column, model: SpanModel) -> dict[str, Column]:
    """Spans to report: all valid ones of the base kinds, and others that the classifier accepts."""
    def reported(kind: str, spans: Column) -> Column:
        return spans if kind in BASE_KINDS else F.filter(spans, lambda x: model.accepts(kind, x))

    return {kind: reported(kind, spans) for kind, spans in candidates(text).items()}


def find_personal_data(docs: DataFrame, text: str = "text", prefix: str = "pii_") -> DataFrame:
    """``docs`` with one array of spans per kind, in columns named ``prefix`` + kind.

    Null texts count as empty.  Rows and other columns stay as they are, except
    that columns of the same names are replaced.  A table without candidates
    (or without rows) trains no classifier.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    model = fit_span_model(docs.select(whole.alias("text")))
    return docs.withColumns({f"{prefix}{k}": spans for k, spans in personal_spans(whole, model).items()})


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every reported span by its kind in angle brackets; a null text stays null."""
    columns = docs.columns
    found = find_personal_data(docs, text, prefix="__pii_")

    def tag(kind: str) -> Column:
        return F.transform(
            f"__pii_{kind}",
            lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind")),
        )

    tagged = F.array_sort(F.concat(*[tag(k) for k in KINDS]))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    cut = lambda a, b: F.substring(F.col(text), (a + 1).cast("int"), (b - a).cast("int"))
    masked = F.aggregate(
        tagged,
        start,
        lambda s, x: F.struct(
            F.when(
                x["start"] >= s["at"], F.concat(s["done"], cut(s["at"], x["start"]), F.lit("<"), x["kind"], F.lit(">"))
            )
            .otherwise(s["done"])
            .alias("done"),
            F.greatest(s["at"], x["end"]).alias("at"),
        ),
        lambda s: F.concat(s["done"], cut(s["at"], F.char_length(F.col(text)).cast("long"))),
    )
    any_span = F.size(tagged) > 0
    return found.withColumn(text, F.when(any_span, masked).otherwise(F.col(text))).select(*columns)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base kinds, and all spans."""
    found = find_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.size(f"pii_{k}").cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list({k: F.col(f"pii_{k}") for k in BASE_KINDS}), 256).alias("base_sha256"),
        span_list({k: F.col(f"pii_{k}") for k in KINDS}).alias("spans"),
    )
