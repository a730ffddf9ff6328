"""Array expressions that stay linear on very long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, state: Column, step: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column],
            kind: str) -> Column:
    """``emit(state, item)`` for each item in order, where ``step(state, item)`` gives the next item's state.

    ``kind`` is the type of what ``emit`` returns. Results are appended to
    chunks of :data:`CHUNK` and the chunks to the whole, since each append
    copies its array.
    """

    def within(done: Column, item: Column) -> Column:
        return F.struct(step(done["state"], item).alias("state"),
                        F.concat(done["out"], F.array(emit(done["state"], item))).alias("out"))

    def start(value: Column) -> Column:
        return F.struct(value.alias("state"), F.array().cast(f"array<{kind}>").alias("out"))

    def chunk(done: Column, i: Column) -> Column:
        part = F.aggregate(F.slice(items, i * CHUNK + 1, F.lit(CHUNK)), start(done["state"]), within)
        return let(part, lambda p: F.struct(p["state"].alias("state"), F.concat(done["out"], F.array(p["out"])).alias("out")))

    chunks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int"))
    empty = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    found = F.aggregate(chunks, empty, chunk, lambda done: F.flatten(done["out"]))
    return F.when(F.size(items) > 0, found).otherwise(F.array().cast(f"array<{kind}>"))
