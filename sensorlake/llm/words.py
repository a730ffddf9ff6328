"""Words of whole texts inside Python tasks, in blocks so that very long texts stay cheap."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK_BYTES = 1 << 20


def word_blocks(text: str | None, block_bytes: int = BLOCK_BYTES, table: bytes | None = None) -> Iterator[list[bytes]]:
    """Lists of the text's UTF-8 words, split at ASCII white space, about ``block_bytes`` at a time.

    ``table`` maps every byte first, for instance upper case to lower case.
    """
    data = (text or "").encode("utf-8").translate(table)
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, min(start + block_bytes, len(data)))
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end + 1
