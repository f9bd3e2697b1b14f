"""Work on long arrays inside a row, with built-in functions and in nearly linear time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Appending copies an array, so long results are put together from stretches of this length.
STRETCH = 128


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda refers to it often."""
    return F.element_at(F.transform(F.array(value), use), 1)


def stretches(items: Column) -> Column:
    """``items`` cut into arrays of STRETCH items; none if it is empty."""
    def cut(whole: Column) -> Column:
        last = F.floor((F.size(whole) - 1) / STRETCH).cast("int")
        places = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.size(whole) > 0)
        return F.transform(places, lambda i: F.slice(whole, i * STRETCH + 1, STRETCH))

    return bind(items, cut)


def scanned(items: Column, kind: str, advance: Callable[[Column, Column], Column],
            emit: Callable[[Column, Column], Column]) -> Column:
    """All that ``emit(at, item)`` gives, item by item, as one array of type ``kind``.

    ``at`` is an int that starts at 0 and moves by ``advance(at, item)``; ``emit`` returns an array.
    """
    none = F.array().cast(kind)

    def starts(parts: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(parts, first, lambda seen, part: F.struct(
            F.aggregate(part, seen["at"], advance).alias("at"), F.array_append(seen["starts"], seen["at"]).alias("starts")))["starts"]

    def one(part: Column, at: Column) -> Column:
        return F.aggregate(part, F.struct(at.alias("at"), none.alias("out")), lambda seen, item: F.struct(
            advance(seen["at"], item).alias("at"), F.concat(seen["out"], emit(seen["at"], item)).alias("out")))["out"]

    return bind(stretches(items), lambda parts: bind(
        starts(parts), lambda at: F.flatten(F.transform(parts, lambda part, i: one(part, F.get(at, i))))))
