"""Licence rules against a plain version of the same matching, and fixed readings."""

import random
import re

from pyspark.sql import functions as F

from sensorlake.llm.arrays import running
from sensorlake.llm.license_names import PHRASES, all_rules
from sensorlake.llm.license_scan import confidence, license_detections

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}

READINGS = [
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]), ("Released under the MIT License", ["mit"]),
    ("SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3"]), ("the GNU General Public License, version 2", ["gpl-2"]),
    ("Apache License, Version 2.0", ["apache-2"]), ("a 3-clause BSD license", ["bsd-3-clause"]),
    ("dual licensed under the Apache License 2.0 or the MIT licence", ["apache-2", "mit"]),
    ("He drove under the apache tree without a licence.", []), ("under the mit Key license", []), ("", []), (None, []),
]


def plain_scan(text):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    joined = f" {' '.join(words)} "
    found = []
    for i, rule in enumerate(all_rules()):
        if f" {rule.keyword}" in joined:
            for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", joined):
                start = joined[:m.start()].count(" ") - 1
                found.append((start, start + m.group().count(" ") + 1, rule.label, rule.priority, i, rule.base))
    kept = [d for d in found if not any(
        e[0] <= d[0] and d[1] <= e[1] and e[3] >= d[3] and ((e[0], e[1]) != (d[0], d[1]) or (-e[3], e[4]) < (-d[3], d[4]))
        for e in found)]
    order = lambda d: (d[0], -d[1], -d[3], d[4])
    return len(words), [d[:4] for d in sorted(found, key=order) if d[5]], [d[:4] for d in sorted(kept, key=order)]


def test_known_readings(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(READINGS)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_detections(df).withColumn("score", confidence(F.col("detections"))).collect()}
    assert [sorted({d["label"] for d in got[i]["detections"]}) for i in range(len(READINGS))] == [labels for _, labels in READINGS]
    assert [got[i]["score"] > 0 for i in range(len(READINGS))] == [bool(labels) for _, labels in READINGS]


def test_equals_plain_matching(spark, docs, texts, no_docs):
    draw = random.Random(2)
    pieces = [t for t, _ in READINGS if t] + [*PHRASES, "MIT", "license", "version 2", "cc by nc sa 4.0", "under", "GPL", "é", "--", "1", "by"]
    mixed = [" ".join(draw.choice(pieces) for _ in range(draw.randint(1, 25))) for _ in range(150)]
    mixed += [mixed[0]] * 3 + ["Licensed under CC BY-NC 4.0. " * 3000]
    df = docs.unionByName(spark.createDataFrame([(1000 + i, t, "s", "k", 1) for i, t in enumerate(mixed)], docs.schema))
    wanted = dict(enumerate(texts)) | {1000 + i: t for i, t in enumerate(mixed[:-1])}
    got = {r["doc_id"]: r for r in license_detections(df).collect()}
    for i, text in wanted.items():
        assert (got[i]["n_words"], *[list(map(tuple, got[i][c])) for c in ("phrases", "detections")]) == plain_scan(text)
    longest = got[1000 + len(mixed) - 1]
    assert len(longest["phrases"]) == 3000 and {d["label"] for d in longest["detections"]} == {"cc-by-nc"}
    assert license_detections(no_docs).count() == 0


def test_running_results_follow_the_state(spark):
    df = spark.createDataFrame([(list(range(n)),) for n in (0, 1, 256, 257, 1000)], "items array<int>")
    sums = running(F.col("items"), F.lit(0), lambda s, x: s + x, lambda s, x: s, "int")
    for row in df.select("items", sums.alias("sums")).collect():
        assert row["sums"] == [sum(row["items"][:i]) for i in range(len(row["items"]))]
