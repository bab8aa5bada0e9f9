"""General helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    floor,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)


def once(expr: Column, name: str) -> Column:
    """Select an expensive expression as column ``name``, evaluating it only once per row.

    Catalyst inlines a plain alias into every filter it pushes down, which would reparse a
    payload for each filter. It cannot push a filter through a generator.
    """
    return explode(array(expr)).alias(name)


def evaluate_struct_once(expr: Column) -> Column:
    """Evaluate a struct once per row, like ``once``, and expand its fields into columns."""
    return inline(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once regardless of how often ``body`` references it."""
    return transform(array(expr), lambda x: body(x))[0]


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def grade(score_col: str, decimals: int) -> Column:
    """Quantize a score into a sort key, so scores that are equal when rounded to ``decimals`` places tie.

    This orders rows as ``round`` would, without converting every value to a ``BigDecimal``.
    """
    return floor(col(score_col) * 10**decimals + 0.5)


def deterministic_uniform(key: Column | str) -> Column:
    """Hash ``key`` to a pseudorandom number in (0, 1], so task retries produce the same value."""
    return (shiftrightunsigned(xxhash64(key), 12) + 1) / 2**52


def elements_after(array_col: str, position_col: str) -> Column:
    """Return the array elements after the 0-based index in ``position_col``."""
    return F.slice(array_col, col(position_col) + 2, size(array_col))
