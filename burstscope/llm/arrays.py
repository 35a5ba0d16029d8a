"""Expressions that Spark's functions lack, built from them: local names, running totals and plain lower case."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body uses it inside a lambda."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an int array, within blocks first, so that long arrays cost little more per element."""

    def extend(totals: Column, x: Column) -> Column:
        return F.concat(totals, F.array(combine(F.coalesce(F.get(totals, F.size(totals) - 1), F.lit(0)), x)))

    def scan(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), extend)

    def shift(blocks: Column) -> Column:
        before = scan(F.transform(blocks, lambda block: block[F.size(block) - 1]))

        def move(totals: Column) -> Column:
            return F.transform(
                blocks, lambda block, b: F.transform(block, lambda x: combine(F.coalesce(F.get(totals, b - 1), F.lit(0)), x))
            )

        return F.flatten(let(before, move))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: scan(F.slice(values, at, F.lit(_BLOCK))))
    return F.when(F.size(values) > _BLOCK, let(blocks, shift)).otherwise(scan(values))


def running_sum(values: Column) -> Column:
    """Each element of an int array plus all before it."""
    return let(values, lambda v: _running(v, lambda a, b: a + b))


def running_max(values: Column) -> Column:
    """The largest of each element of a non-negative int array and all before it."""
    return let(values, lambda v: _running(v, lambda a, b: F.greatest(a, b)))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it was."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
