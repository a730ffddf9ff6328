"""Personal data in texts: pattern rules, and weakly supervised spans that the rules miss.

Pattern rules find e-mail addresses, IP addresses, card numbers and phone
numbers. Further candidates (long identifiers, keys, numbers glued to their
neighbours, national phone and grouped identity numbers, and whatever follows a
word that announces a secret) get votes from labelers: shapes, a gazetteer of
those words, and context. Expectation-maximisation estimates each labeler's
reliability from their agreements alone; the resulting soft labels train a
logistic classifier of spans. Everything that touches documents is built from
Spark's own functions; only counts of vote patterns, at most two to the number
of signals, reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

# The quantifiers that never give back ("++") and the look-behinds change no match; they keep
# the search linear on long runs of word characters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words that announce a secret or a personal number just before it.
GAZETTEER = (
    "password", "passwd", "pwd", "secret", "token", "key", "card", "account", "iban", "phone", "tel", "mobile",
    "passport", "ssn", "licence", "license", "login", "pin",
)
# National phone numbers, and identity and account numbers written in groups.
NATIONAL_PHONE = (
    r"\([0-9]{2,5}\)[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"
    r"|0[0-9]{1,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}|0[0-9](?:[ .][0-9]{2}){4}"
)
GROUPED_IDENTITY = (
    r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"
    r"|[A-Z]{2}[0-9]{2}(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?|[A-Z]{2}(?: [0-9]{2}){3} [A-Z]"
)
# What may stand between a word of the gazetteer and its value, as in "passport no. C01X00T47".
_LINK = r"s?(?:[ _](?:number|code|no|nr|is))?[\"')]{0,2}[\s:=#.]{1,3}[\"'(]?"
_GROUP = "[A-Z]{0,3}[0-9][0-9A-Z]*+"
_STOP = r"\s\"'<>,;"
# The value after such a word: groups with four digits or more, or anything of four characters with a
# digit. Only after "password:" and the like can it be without digits. The first look-ahead passes over
# plain words before the costly look-behind.
_ANNOUNCED = (
    rf"(?=[^{_STOP}:=#.0-9]{{0,40}}+[^{_STOP}])(?=[^{_STOP}:=#.])(?<=[\s:=#.\"'(])"
    rf"(?<=(?<![A-Za-z])(?i:(?:{'|'.join(GAZETTEER)}){_LINK}))"
    rf"(?:(?=(?:[ ./()-]{{0,2}}[A-Z]{{0,3}}[0-9]){{4}})(?:\([0-9]{{1,5}}\)[ .-]?)?{_GROUP}(?:[ ./-]{_GROUP})*+(?![^{_STOP}.:!?)\]}}])"
    rf"|(?=[^{_STOP}]*[0-9])[^{_STOP}(][^{_STOP}]{{2,}}[^{_STOP}.:!?)\]}}])"
    rf"|(?<=[=:]\s?[\"']?)(?<=(?i:password|passwd|pwd|secret|login)[\"']?\s?[=:]\s?[\"']?)"
    rf"[^{_STOP}:=.()\[\]{{}}]{{4,}}+(?![(\[]|\.\w)"
)
CANDIDATE = (
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
    rf"|(?<![A-Za-z0-9])(?:(?=[(0-9A-Z])(?<![0-9][.-])(?:{NATIONAL_PHONE}|{GROUPED_IDENTITY})(?![A-Za-z0-9]|[.-][0-9])"
    rf"|{_ANNOUNCED}|(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{{12,}}+)"
)
BEFORE_CHARS = 24
_SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"


def occurrences(text: Column, pattern: str) -> Column:
    """Array of ``(start, end, value, before)`` of all matches, in code points, end exclusive.

    Positions are running sums of the lengths of matches and of the text
    between them; ``before`` is the end of the text before the match.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(BEFORE_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(pairs, start, step, lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True if a string of digits has a valid Luhn check digit."""
    values = F.transform(F.sequence(F.lit(1), F.length(digits)),
                         lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return (F.length(digits) > 0) & (F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _valid_spans(kind: str) -> Column:
    """``(kind, start, end)`` of the matches in column ``kind`` that pass its check."""
    valid = F.filter(kind, lambda s: _valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _numeric(c: Column) -> Column:
    return F.regexp_like(c["value"], F.lit("^[0-9]+$"))


def _matches(field: str, pattern: str) -> Callable[[Column, Column], Column]:
    return lambda c, base: F.regexp_like(c[field], F.lit(pattern))


def _dated(c: Column) -> Column:
    """True for a year, date or version number that nothing assigns and no word for a secret announces."""
    plain = r"^(?:(?:19|20)[0-9]{2}(?:[./-][0-9]{1,2}){0,2}|v?[0-9]{1,2}(?:[./-][0-9]{1,4}){1,3})$"
    meant = rf"(?i)(?:[=:]\s?[\"']?|(?:password|passwd|pwd|login|pin){_LINK})$"
    return F.regexp_like(c["value"], F.lit(plain)) & ~F.regexp_like(c["before"], F.lit(meant))


# Signals of a candidate ``c`` in a text with the spans ``base``: what each votes for (1 personal
# data, -1 anything else, 0 no vote, only a feature of the classifier) and when it fires.
SIGNALS: dict[str, tuple[int, Callable[[Column, Column], Column]]] = {
    "key_shape": (1, _matches("value", "^[A-Z]{4}[0-9A-Z]{16}$")),
    "hex_shape": (1, _matches("value", "^(?=.*[a-f])[0-9a-f]{16,}$")),
    "check_digit": (1, lambda c, base: _numeric(c) & F.length(c["value"]).between(13, 19) & passes_luhn(c["value"])),
    "phone_shape": (1, _matches("value", rf"^(?:\+.*|{NATIONAL_PHONE})$")),
    "identity_shape": (1, _matches("value", f"^(?:{GROUPED_IDENTITY})$")),
    "no_check_digit": (-1, lambda c, base: _numeric(c) & (F.length(c["value"]) >= 12) & ~passes_luhn(c["value"])),
    "few_digits": (-1, _matches("value", "^(?=.{12})(?:[A-Za-z]{4,}[0-9]?)+$")),
    "plain_word": (-1, _matches("value", "^[A-Za-z]+$")),
    "date_or_version": (-1, lambda c, base: _dated(c)),
    "announced": (1, lambda c, base: ~_dated(c) & F.regexp_like(
        c["before"], F.lit(rf"(?i)(?:{'|'.join(GAZETTEER)})(?:\W{{0,4}}|{_LINK})$"))),
    "assigned": (1, _matches("before", "[=:] ?[\"']?$")),
    "near_personal_data": (1, lambda c, base: F.exists(
        base, lambda b: (b["start"] - c["end"] < 40) & (c["start"] - b["end"] < 40))),
    "long": (0, lambda c, base: F.length(c["value"]) >= 24),
    "numeric": (0, lambda c, base: _numeric(c)),
    "upper_case": (0, _matches("value", "[A-Z]")),
}


def scanned(docs: DataFrame, text_col: str) -> DataFrame:
    """Columns ``doc`` (the whole row), ``text``, ``base`` and ``candidates``.

    ``base`` holds the valid pattern spans ``(kind, start, end)`` by kind and
    start. ``candidates`` are those outside them, with their signals as bits.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("doc", "text", *[occurrences(F.col("text"), p).alias(k) for k, p in PATTERNS.items()],
                       occurrences(F.col("text"), CANDIDATE).alias("other"))
    rows = rows.select("doc", "text", F.concat(*map(_valid_spans, PATTERNS)).alias("base"), "other")
    free = F.filter("other", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))

    def with_signals(c: Column) -> Column:
        bits = [F.when(fires(c, F.col("base")), 1 << i).otherwise(0) for i, (_, fires) in enumerate(SIGNALS.values())]
        phone = F.regexp_like(c["value"], F.lit(rf"^(?:\+.*|{NATIONAL_PHONE})$"))
        kind = F.when(phone, "phone_like").when(F.regexp_like(c["value"], F.lit("^[0-9 ./()-]+$")), "number").otherwise("secret")
        return F.struct(kind.alias("kind"), c["start"].alias("start"), c["end"].alias("end"), reduce(Column.__add__, bits).alias("bits"))

    return rows.select("doc", "text", "base", F.transform(free, with_signals).alias("candidates"))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of the signals, in their order, and the intercept."""

    weights: tuple[float, ...]
    intercept: float


def _reliability_model(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Probability that a candidate is personal data, for each pattern of signals.

    Each labeler has one reliability, the chance that its vote is right;
    expectation-maximisation starts from 0.8 and keeps it between 0.6 and
    0.99, so a labeler can lose weight but never turn around. Without votes
    either answer is as likely.
    """
    votes = [vote for vote, _ in SIGNALS.values()]
    reliability = [0.8] * len(votes)
    soft: dict[int, float] = {}
    for _ in range(rounds):
        odds = [math.log(r / (1 - r)) for r in reliability]
        soft = {m: 1 / (1 + math.exp(-sum(v * o for i, (v, o) in enumerate(zip(votes, odds)) if m >> i & 1)))
                for m in counts}
        for i, vote in enumerate(votes):
            cast = sum(n for m, n in counts.items() if m >> i & 1)
            right = sum(n * (soft[m] if vote > 0 else 1 - soft[m]) for m, n in counts.items() if m >> i & 1)
            reliability[i] = min(max((right + 8) / (cast + 10), 0.6), 0.99)
    return soft


def train(candidates: DataFrame, steps: int = 400) -> SpanClassifier | None:
    """Fit the span classifier on the ``candidates`` arrays of :func:`scanned`; None without candidates."""
    rows = candidates.select(F.explode("candidates.bits").alias("bits")).groupBy("bits").count().collect()
    counts = {r["bits"]: r["count"] for r in rows}
    if not counts:
        return None
    soft, total, k = _reliability_model(counts), sum(counts.values()), len(SIGNALS)
    weights, intercept = [0.0] * k, 0.0
    for _ in range(steps):
        slope, offset = [-0.001 * w for w in weights], 0.0
        for m, n in counts.items():
            on = [i for i in range(k) if m >> i & 1]
            error = n / total * (soft[m] - 1 / (1 + math.exp(-intercept - sum(weights[i] for i in on))))
            offset += error
            for i in on:
                slope[i] += error
        weights = [w + 2 * s for w, s in zip(weights, slope)]
        intercept += 2 * offset
    return SpanClassifier(tuple(weights), intercept)


def all_spans(base: Column, candidates: Column, model: SpanClassifier | None) -> Column:
    """Pattern spans followed by the candidates that the classifier accepts, by kind and start."""
    if model is None:
        return base

    def accepted(c: Column) -> Column:
        on = [F.when(c["bits"].bitwiseAND(F.lit(1 << i)) != 0, w).otherwise(0.0) for i, w in enumerate(model.weights)]
        return reduce(Column.__add__, on, F.lit(model.intercept)) > 0

    added = F.transform(F.filter(candidates, accepted), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return F.concat(base, F.array_sort(added))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by its kind in brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        parts = F.concat(done["parts"], F.array(between, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, step, finish))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, spans)`` per row: pattern spans, and those with the learned ones added.

    Both are arrays of ``(kind, start, end)`` in code points, end exclusive.
    Null and empty texts have none; repeated rows come back repeated. Texts
    are scanned once and only spans are kept for training and scoring.
    """
    found = stored(scanned(docs.select(id_col, text_col), text_col)
                   .select(F.col("doc")[id_col].alias("id"), "base", "candidates"))
    spans = all_spans(F.col("base"), F.col("candidates"), train(found))
    return found.select(F.col("id").alias(id_col), "base", spans.alias("spans"))


def without_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind, such as ``[EMAIL]``.

    Other columns are unchanged and null texts stay null.
    """
    rows = scanned(docs, text_col)
    model = train(rows)
    clean = rows.select("doc", redacted(F.col("text"), all_spans(F.col("base"), F.col("candidates"), model)).alias("clean"))
    columns = [F.when(F.col("doc")[c].isNotNull(), F.col("clean")).alias(c) if c == text_col else F.col("doc")[c].alias(c)
               for c in docs.columns]
    return clean.select(*columns)
