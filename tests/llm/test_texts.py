"""Encoding, personal data, quality rules and source mixing on whole texts."""

import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from sensorlake.llm import byte_bpe, mixing, personal_data, quality_rules


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_encoding_equals_the_reference_encoder(docs, texts, ranks):
    own = byte_bpe.load(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=own.ranks, special_tokens={})
    rows = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    rows = rows.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()
    digests = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("found")).select("doc_id", "found.*").collect()
    assert {tuple(r) for r in digests} == {
        (r["doc_id"], len(r["ids"]) // 4, sha256(r["ids"]).hexdigest(), sha256(r["back"]).hexdigest()) for r in rows}
    assert docs.limit(0).select(byte_bpe.round_trip(F.col("text"), ranks)).count() == 0
    long = ["ab" * 4000, "aaaa" * 900, "日本語の文" * 500]
    assert [np.frombuffer(i, "<u4").tolist() for i in own.encode_texts(long)] == [plain.encode_ordinary(t) for t in long]


# Addresses, numbers and keys made up for this test.
PERSONAL = [
    "write a.b@mail.example.com or c@d.ef_g@h.ij now", "host 10.0.0.255 not 10.0.0.256 but 1.2.3.4.5.6.7.8",
    "pay 4539 1488 0343 6467 or 4539 1488 0343 6468", "call +1 (202) 555-0143 or +12", "password=9f8e7d6c5b4a39281706",
    "é mail x@y.zz, token = \"0123456789abcdef0123456789abcdef\"", "no data here 2024", None, "",
]


def test_personal_data(spark):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(PERSONAL)], "doc_id long, text string, base int")
    got = {r["doc_id"]: r for r in personal_data.personal_data(df).collect()}
    found = [[(s["kind"], PERSONAL[i][s["start"]:s["end"]]) for s in got[i]["base"]] for i in range(len(PERSONAL))]
    assert found == [
        [("email", "a.b@mail.example.com"), ("email", "c@d.ef"), ("email", "_g@h.ij")],
        [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        [("card", "4539 1488 0343 6467")], [("phone", "+1 (202) 555-0143")], [], [("email", "x@y.zz")], [], [], [],
    ]
    assert [s["kind"] for s in got[4]["spans"]] == ["secret"]
    clean = {r["doc_id"]: r for r in personal_data.without_personal_data(df).collect()}
    assert clean[4]["text"] == "password=[SECRET]" and clean[6]["text"] == PERSONAL[6] and clean[7]["text"] is None
    assert clean[0]["text"] == "write [EMAIL] or [EMAIL][EMAIL] now" and clean[0]["base"] == 0
    assert personal_data.personal_data(df.limit(0)).count() == 0


# Numbers and passwords made up for this test, with the part that is personal.
SHORT_OR_GROUPED = [
    ("SSN 123-45-6789", "123-45-6789"), ("phone (202) 555-0143", "(202) 555-0143"), ("passport C01X00T47", "C01X00T47"),
    ("password=hunter2", "hunter2"), ("password: dragon.", "dragon"), ("PIN code 1984", "1984"),
    ("ask 020 7946 0958 first", "020 7946 0958"), ("account no. 12345678, thanks", "12345678"),
    ("iban DE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 00"), ('{"password": "p@ss-w0rd!x"}', "p@ss-w0rd!x"),
    ("the key findings of 2021", None), ("License, Version 2.0", None), ("license v2.0.1 and key 2021", None),
    ("a hotel 1234, a monkey 55555", None), ("from 2021-01-15 to 12.05.2023", None), ("password manager", None),
]


def test_short_and_grouped_personal_data(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SHORT_OR_GROUPED)], "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(df).collect()}
    found = [[t[s["start"]:s["end"]] for s in got[i]] for i, (t, _) in enumerate(SHORT_OR_GROUPED)]
    assert found == [[value] if value else [] for _, value in SHORT_OR_GROUPED]


def test_quality_measurements_and_ablations(docs, texts, no_docs):
    entries = quality_rules.ledger(docs)
    for row in entries.collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    failures = [r["failures"] for r in entries.collect()]
    for row in quality_rules.ablations(entries, "v2").collect():
        bit = quality_rules.mask((row["rule"],))
        assert row["n_failed"] == sum(f & bit > 0 for f in failures)
        assert row["n_only_this"] == sum(f == bit for f in failures)
    assert quality_rules.ledger(no_docs).count() == 0


def test_mix_reaches_its_weights(spark, no_docs):
    sizes = {"a": 600, "b": 100, "c": 30, None: 10}
    rows = [(i, "w " * 20, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = mixing.mix_sources(df, target_entropy=0.8, max_repeats=20, blocks=16).toPandas()
    assert uses["doc_id"].nunique() == len(rows)  # every document is used
    share = uses.groupby("source", dropna=False)["n_tokens"].sum() / uses["n_tokens"].sum()
    assert abs(-(share * np.log(share)).sum() / np.log(4) - 0.8) < 0.02
    assert uses.groupby("doc_id").size().max() <= 20
    first = uses[uses["mix_position"] < 0.5].groupby("source", dropna=False)["n_tokens"].sum()
    assert abs(first["a"] / first.sum() - share["a"]) < 0.1
    limited = mixing.mix_sources(df, target_entropy=1.0, max_repeats=2, blocks=16).toPandas()
    assert limited.groupby("doc_id").size().max() == 2
    assert mixing.mix_sources(no_docs).count() == 0


def test_mixed_sources_keep_missing_and_repeated_ids(spark):
    rows = [(None if i < 5 else i // 2, f"w{i} w w", "a") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_sources(spark, df, "")
    assert Counter(map(tuple, mixed.collect())) == Counter(rows)


def test_mix_uses_documents_without_tokens(spark):
    rows = [(i, None if i % 3 == 0 else "" if i % 3 == 1 else "w w", "a" if i < 50 else "b") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        uses = mixing.mix_sources(df, seed=seed).toPandas()
        assert set(uses["doc_id"]) == set(range(60))
        assert uses["mix_position"].between(0, 1).all()
