"""Finding personal data by weak supervision.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers; their
spans always count.  Looser patterns propose more spans: written-out addresses,
national phone numbers, IPv6, and numbers that a plain pattern lost because it
ran on into a neighbouring number.  Four labelers vote on every span: its shape,
a gazetteer of known prefixes and endings, the words before it, and its checksum.
Expectation-maximisation over all spans of the corpus estimates how far each
labeler can be trusted, and a logistic regression fitted on the resulting
probabilities decides which of the proposed spans count.

Spans enter the estimation as counts of vote patterns, of which there are a few
hundred at most, so its cost doesn't grow with the corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from ratelake.llm.common import read_table, written

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
ACCEPT = 0.9

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_WRITTEN_AT = re.compile(r" ?(?:\(at\)|\[at\]) ?| at (?=[A-Za-z0-9-]+ dot )", re.IGNORECASE)
_WRITTEN_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?| dot )[A-Za-z0-9-]+)+", re.IGNORECASE)
_LOOSE = (
    (IP, re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")),
    (CARD, re.compile(r"(?<![0-9])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])")),
    (PHONE, re.compile(r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")),
)

#: Words before a span that speak for its kind.
_CUES = tuple(map(re.compile, (
    r"\b(?:e-?mail|mail|contact|write to|reach)\b", r"\b(?:ip|address|host|server|login|from)\b",
    r"\b(?:card|visa|mastercard|amex|credit|debit|payment|paid)\b", r"\b(?:phone|tel|telephone|mobile|cell|call|fax|sms|whatsapp)\b")))
#: Words before a span that speak for another sort of number.
_OTHER = re.compile(r"\b(?:order|invoice|version|isbn|issn|part|serial|sku|ref|reference|tracking|ticket|section|chapter|id|no)\b")
#: Common last parts of e-mail domains.
_ENDINGS = frozenset("com org net edu gov io co info biz de fr es it nl uk us ca eu ch at be se no dk fi pl pt br mx jp cn in au nz".split())
_SHAPES = (
    re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"), re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9A-Fa-f:]{15,39}"),
    re.compile(r"[0-9]{13,16}|[0-9]{4}([ -])[0-9]{4}(?:\1[0-9]{4}){2}|3[47][0-9]{2}([ -])[0-9]{6}\2[0-9]{5}"),
    re.compile(r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}|\+[0-9][0-9 .-]{7,17}[0-9]"))
_SPANS = ArrayType(StructType([
    StructField("start", IntegerType()), StructField("kind", IntegerType()), StructField("stop", IntegerType()),
    StructField("base", BooleanType()), StructField("votes", StringType())]))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _run_before(text: str, stop: int, least: int) -> int:
    """Where the local part of an address that ends at ``stop`` begins."""
    start = stop
    while start > least and _LOCAL.match(text[start - 1]):
        start -= 1
    return start


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, stop`` of every match of the plain patterns that passes its test."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = _run_before(text, at, done)
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, EMAIL, domain.end()))
            done = domain.end()
        at = text.find("@", at + 1)
    found += [(m.start(), IP, m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    found += [(m.start(), CARD, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(m.start(), PHONE, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def proposed_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the looser patterns that overlap neither ``taken`` nor each other."""
    found = [(m.start(), kind, m.end()) for kind, pattern in _LOOSE for m in pattern.finditer(text)]
    for at in _WRITTEN_AT.finditer(text):
        start = _run_before(text, at.start(), 0)
        if start < at.start() and (domain := _WRITTEN_DOMAIN.match(text, at.end())):
            found.append((start, EMAIL, domain.end()))
    kept, edge, others = [], 0, iter([*taken, (len(text) + 1, 0, len(text) + 1)])
    other, passed = next(others), 0
    for start, kind, stop in sorted(found):
        while other[0] < stop:
            passed, other = max(passed, other[2]), next(others)
        if start >= max(edge, passed):
            kept.append((start, kind, stop))
            edge = stop
    return kept


def votes(text: str, start: int, kind: int, stop: int) -> str:
    """What shape, gazetteer, context and checksum say: ``+`` for, ``-`` against, ``0`` nothing."""
    span, before = text[start:stop], text[max(0, start - 40):start].lower()
    digits = _digits(span)
    known = (
        lambda: re.split(r"[^A-Za-z0-9]+", span)[-1].lower() in _ENDINGS, lambda: digits[:1] not in ("", "0"),
        lambda: digits[0] in "3456", lambda: digits[-10:][:1] not in ("0", "1"))[kind]()
    context = "-" if _OTHER.search(before) else "+" if _CUES[kind].search(before) else "0"
    checksum = ("+" if passes_luhn(digits) else "-") if kind == CARD else "0"
    return ("+" if _SHAPES[kind].fullmatch(span) else "-") + ("+" if known else "-") + context + checksum


@F.pandas_udf(_SPANS)
def labelled_spans(texts: pd.Series) -> pd.Series:
    """Plain and proposed spans of each text, by place, with the labelers' votes."""
    result = []
    for text in texts:
        text = text or ""
        base = base_spans(text)
        every = sorted([(*s, True) for s in base] + [(*s, False) for s in proposed_spans(text, base)])
        result.append([{"start": a, "kind": k, "stop": b, "base": own, "votes": votes(text, a, k, b)} for a, k, b, own in every])
    return pd.Series(result, dtype=object)


def span_probabilities(patterns: dict[str, int], turns: int = 30) -> dict[str, float]:
    """How likely spans of each vote pattern are personal data.

    ``patterns`` counts the spans of each pattern: a kind's number, then one vote
    a labeler.  Votes count as independent given the truth; the start is the
    majority.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    weight = np.array([patterns[p] for p in names], float)
    told = np.array([[[v == s for s in "-0+"] for v in p[1:]] for p in names], float)
    balance = (told[:, :, 2] - told[:, :, 0]).sum(axis=1)
    truth = 1 / (1 + np.exp(-2 * balance))
    for _ in range(turns):
        log_odds = np.log((weight @ truth + 1) / (weight @ (1 - truth) + 1))
        for belief, sign in ((truth, 1), (1 - truth, -1)):
            seen = np.einsum("p,plv->lv", weight * belief, told)
            # A labeler starts out as right rather than wrong, which also settles which class is which.
            rates = seen + (np.array([1, 2, 4]) if sign > 0 else np.array([4, 2, 1]))
            log_odds = log_odds + sign * np.einsum("plv,lv->p", told, np.log(rates / rates.sum(axis=1, keepdims=True)))
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    kinds = np.array([[p[0] == str(k) for k in range(len(KINDS))] for p in names], float)
    features = np.hstack([told[:, :, 2] - told[:, :, 0], kinds])
    slope, share = np.zeros(features.shape[1]), weight / weight.sum()
    for _ in range(2_000):
        guess = 1 / (1 + np.exp(-features @ slope))
        slope += 2.0 * (features.T @ (share * (truth - guess)) - 1e-4 * slope)
    return dict(zip(names, (1 / (1 + np.exp(-features @ slope))).tolist()))


def accepted_patterns(spans: DataFrame, accept: float = ACCEPT) -> list[str]:
    """The vote patterns whose spans count, estimated from a ``spans`` column.

    Numbers that fail their checksum inform the estimates but never count.
    """
    each = spans.select(F.explode("spans").alias("s")).groupBy(F.concat(F.col("s.kind").cast("string"), "s.votes").alias("pattern")).count()
    return [p for p, likely in span_probabilities({r["pattern"]: r["count"] for r in each.collect()}).items()
            if likely >= accept and p[-1] != "-"]


def counted_spans(spans: Column, accepted: list[str]) -> Column:
    return F.filter(spans, lambda s: s["base"] | F.concat(s["kind"].cast("string"), s["votes"]).isin(accepted))


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redacted_documents(docs: DataFrame) -> DataFrame:
    """Put ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>`` in place of personal data.

    ``n_chars`` follows the new text where the column exists; all rows and
    columns stay.  Spans that overlap are replaced by the first one's name.
    """
    found = written(docs.select(F.struct("*").alias("row"), labelled_spans("text").alias("spans")), "spans")
    spans = counted_spans(F.col("spans"), accepted_patterns(found))
    text = F.col("row.text")
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    marks = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))
    step = lambda a, s: F.when(s["start"] < a["at"], F.struct(a["out"].alias("out"), F.greatest(a["at"], s["stop"]).alias("at"))).otherwise(
        F.struct(F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.element_at(marks, s["kind"] + 1)).alias("out"), s["stop"].alias("at")))
    clean = F.aggregate(spans, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    result = found.withColumn("clean", F.when(F.size(spans) > 0, clean).otherwise(text))
    new = {"text": F.col("clean"), "n_chars": F.when(text.isNotNull(), F.length("clean")).cast(
        docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return result.select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of the plain spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = written(docs.select("doc_id", labelled_spans("text").alias("spans")), "spans")
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(counted_spans(F.col("spans"), accepted_patterns(found))).alias("spans"))
