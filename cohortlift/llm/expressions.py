"""Helpers for long array expressions whose cost must stay linear in the length of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``.

    Spark re-evaluates an expression referenced inside a lambda for every element. Binding it to a lambda variable is
    the only way to name a value without the optimiser inlining it.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under an associative ``combine``.

    Appending to an accumulator would copy it at every element; doubling the stride (Hillis-Steele) takes log2(n) passes.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        last_step = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return bind_once(values, scan)
