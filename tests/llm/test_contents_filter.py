"""The filter before the passage index must keep every text that shares a long passage."""

import random
from collections import Counter

from sensorlake.llm.repeated_passages import WINDOW, may_repeat, window_runs


def runs_with_windows(texts):
    for text, start, windows, key, _, _ in window_runs(texts):
        content = texts[text][start:start + windows + WINDOW - 1]
        yield key, content, [content[i:i + WINDOW] for i in range(windows)]


def test_contents_with_a_shared_window_stay():
    """Random texts from a small pool of passages, made up for the test, some just short of a window."""
    rng = random.Random(5)
    shared = dropped = 0
    for _ in range(60):
        pool = [bytes(rng.choices(b"ab cdefgh", k=k)) for k in (40, 250, 399, 400, 401, 900)] + [b"xyz " * 150]
        texts = [b"".join(rng.choice(pool) + bytes(rng.choices(b"abcd ", k=rng.randint(1, 300))) for _ in range(4))
                 for _ in range(4)]
        found = {(key, content): windows for key, content, windows in runs_with_windows([t for t in texts if len(t) >= WINDOW])}
        counts = Counter(w for windows in found.values() for w in windows)
        for keep, windows in zip(may_repeat([content for _, content in found]), found.values()):
            if any(counts[w] > 1 for w in windows):
                shared += 1
                assert keep
            dropped += not keep
    assert shared and dropped
