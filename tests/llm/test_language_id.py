"""Word probabilities against all segmentations, and labels of any spelling."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import language_id
from sensorlake.llm.language_id import LanguageModel


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def all_segmentations(word, chance):
    return sum((chance.get(word[:n], 0.0) * all_segmentations(word[n:], chance) for n in range(1, len(word) + 1)), 0.0) if word else 1.0


def test_words_sum_over_all_segmentations(tmp_path, monkeypatch):
    import base64

    tokens = [bytes([b]) for b in range(256)] + [b" the", b"internationalisation", b"nation", b"inter", b"al", "é".encode(), b"er", b"in"]
    path = tmp_path / "pieces.txt"  # a small vocabulary made up for this test
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    known = sorted({t.strip() for t in tokens if t.strip() and all(97 <= b <= 122 or b > 127 for b in t.strip())})
    p = np.random.default_rng(0).random((len(known), 2)) / 50
    model = LanguageModel(str(path), ("a", "b"), p)
    words = ["the", "interner", "alé", "internationalisation", "x", "nationinter"]
    logs = model.log_words(words)
    for word, row in zip(words, logs):
        for k in range(2):
            chance = all_segmentations(word.encode(), {t: p[i, k] for i, t in enumerate(known)})
            assert row[k] == pytest.approx(math.log(chance))
    monkeypatch.setattr(language_id, "SHORT_BYTES", 0)  # the path of long words gives the same
    assert np.allclose(model.log_words(words), logs)
    assert np.isfinite(model.log_words(["zq" * 5000])).all()


def test_labels_of_any_spelling(spark, ranks):
    samples = {"en": "the house and the garden were quiet", "EN": "STRASSE und der garten waren ruhig und still",
               "zh.hant": "這是一個安靜的花園和房子", "word": "la maison et le jardin étaient calmes"}
    rows = [(i, f"{text} {text}", lang, 0) for i, (lang, text) in enumerate(list(samples.items()) * 8)] + [(99, "the garden", None, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, counts int")
    model = language_id.fit(df, ranks)
    asked = spark.createDataFrame([(t, k) for k, t in samples.items()] + [(None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string")
    got = asked.select("lang", language_id.predict(F.col("text"), model).alias("found")).collect()
    assert all(r["lang"] == r["found"]["lang"] for r in got)
    nothing = language_id.fit(df.limit(0), ranks)
    assert nothing is None and asked.select(language_id.predict(F.col("text"), nothing)["lang"]).distinct().count() == 1
