"""Licences that texts name, grant or quote, found by ordered signature rules.

Hundreds of patterns would be too slow on every text, so a pattern only runs
where its keyword occurs. Their matches overlap: "licensed under CC BY-NC 4.0"
also contains a grant of CC BY. A match inside another one is dropped unless
its rule has a higher priority, which leaves the most specific reading.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import let, running
from sensorlake.llm.license_names import NAME, PASSAGES, PHRASES, STRENGTH, TEXT, Rule, all_rules

# Everything but letters, digits and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Control characters separate words, so they can mark a match in normalised text.
OPEN, CLOSE = "\x01", "\x02"
RULE_TABLE = "array<struct<keyword:string,rules:array<struct<rule:int,label:string,below:int,base:boolean,pattern:string>>>>"
DETECTION = "struct<start:int,back:int,below:int,rule:int,label:string,base:boolean>"


def _hints() -> list[str]:
    """Words of which every text with a detection has at least one."""
    return sorted({"licen", " under ", *PHRASES, *(keyword for found in PASSAGES.values() for keyword, _ in found)})


def _rule_table(rules: list[Rule]) -> Column:
    """Rules by keyword, as one constant array."""
    groups: dict[str, list[dict]] = {}
    for i, rule in enumerate(rules):
        groups.setdefault(f" {rule.keyword}", []).append({
            "rule": i, "label": rule.label, "below": -rule.priority, "base": rule.base, "pattern": f"(?<= )(?:{rule.pattern})(?= )"})
    table = json.dumps([{"keyword": keyword, "rules": found} for keyword, found in groups.items()])
    return F.from_json(F.lit(table), RULE_TABLE)


def _places(text: Column, rule: Column) -> Column:
    """Where ``rule`` matches the normalised text: first word, and last word negated so that longer matches sort first."""
    marked = F.regexp_replace(text, rule["pattern"], F.lit(f"{OPEN}$0{CLOSE}"))

    def positions(words: Column, has_mark) -> Column:
        return F.filter(F.transform(words, lambda w, i: F.when(has_mark(w), i - 1)), F.isnotnull)

    def pairs(words: Column) -> Column:
        return F.zip_with(
            positions(words, lambda w: F.startswith(w, F.lit(OPEN))), positions(words, lambda w: F.endswith(w, F.lit(CLOSE))),
            lambda first, last: F.struct(
                first.alias("start"), (-last).alias("back"), rule["below"].alias("below"), rule["rule"].alias("rule"),
                rule["label"].alias("label"), rule["base"].alias("base")))

    none = F.array().cast(f"array<{DETECTION}>")
    return let(marked, lambda m: F.when(F.contains(m, F.lit(OPEN)), let(F.split(m, " "), pairs)).otherwise(none))


def _outermost(found: Column) -> Column:
    """Sorted detections without those inside an earlier one of the same or a higher priority.

    A detection's container sorts before it, so it is enough to know how far
    the matches of each priority have reached.
    """
    levels = range(NAME, TEXT + 1)

    def step(reach: Column, d: Column) -> Column:
        return F.struct(*[F.when(-d["below"] >= level, F.greatest(reach[f"p{level}"], -d["back"]))
                          .otherwise(reach[f"p{level}"]).alias(f"p{level}") for level in levels])

    def emit(reach: Column, d: Column) -> Column:
        own = reduce(lambda rest, level: F.when(-d["below"] == level, reach[f"p{level}"]).otherwise(rest), levels, F.lit(-1))
        return F.when(own < -d["back"], d)

    nothing = F.struct(*[F.lit(-1).alias(f"p{level}") for level in levels])
    return F.filter(running(found, nothing, step, emit, DETECTION), F.isnotnull)


def license_detections(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, phrases, detections)`` for every row of ``docs``.

    Both arrays hold ``(start, end, label, priority)`` in words from 0, end
    exclusive. ``phrases`` are all places of the fixed phrases, whether or not
    something overlaps them. ``detections`` are what the rules leave after
    suppression, in order of their start; of equal matches the first rule of
    the highest priority stays. Only A to Z are lower-cased. Null and empty
    texts have no words and no detections, and repeated rows come back
    repeated.
    """
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.coalesce(F.col(text_col), F.lit("")), F.lit(" ")), SEPARATORS, " ")
    rows = docs.select(F.col(id_col).alias("id"), spaced.alias("text"))
    rows = rows.select("id", "text", F.lower("text").alias("folded"))
    hinted = reduce(Column.__or__, [F.contains("folded", F.lit(h)) for h in _hints()])
    rows = rows.select(
        "id", (F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
        F.when(hinted, F.translate("text", UPPER, LOWER)).alias("text"))
    groups = F.filter(_rule_table(all_rules()), lambda g: F.contains(F.col("text"), g["keyword"]))
    rules = F.flatten(F.transform(groups, lambda g: g["rules"]))
    found = F.flatten(F.transform(rules, lambda rule: _places(F.col("text"), rule)))
    none = F.array().cast(f"array<{DETECTION}>")
    rows = rows.select("id", "n_words", F.when(F.col("text").isNotNull(), F.sort_array(found)).otherwise(none).alias("found"))

    def plain(detections: Column) -> Column:
        return F.transform(detections, lambda d: F.struct(
            d["start"].cast("long").alias("start"), (1 - d["back"]).cast("long").alias("end"), d["label"].alias("label"),
            (-d["below"]).alias("priority")))

    return rows.select(F.col("id").alias(id_col), "n_words", plain(F.filter("found", lambda d: d["base"])).alias("phrases"),
                       plain(_outermost(F.col("found"))).alias("detections"))


def confidence(detections: Column) -> Column:
    """How surely a text states a licence: the trust in the best rule that matched, 0 without any."""
    trust = F.create_map(*[F.lit(v) for pair in STRENGTH.items() for v in pair])
    return F.coalesce(F.array_max(F.transform(detections, lambda d: F.element_at(trust, d["priority"]))), F.lit(0.0))
