"""The search for close fingerprints loses no pair, wherever the differing bits lie."""

import random

import pytest

from sensorlake.llm.simhash import close_pairs


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_all_close_pairs(spark, max_bits):
    draw = random.Random(max_bits)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for bits in range(1, 6):
            for place in draw.sample(range(64), bits):
                value ^= 1 << place
            values.add(value)
    want = {frozenset(map(signed, (a, b))) for a in values for b in values if 0 < (a ^ b).bit_count() <= max_bits}
    rows = spark.createDataFrame([(signed(v),) for v in values], "print long")
    assert {frozenset(pair) for pair in close_pairs(rows, max_bits).collect()} == want
