"""Small helpers for writing column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, inline, lit, struct

ColumnOrName = Column | str


def reusable(func: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for calls that pass only column names and constants.

    Each step of building an expression is a JVM call, and a streaming job would otherwise incur
    that overhead in every micro-batch.
    """
    cached_func = lru_cache(typed=True)(func)

    @wraps(func)
    def wrapper(*args, **kwargs) -> Column:
        has_column_args = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (func if has_column_args else cached_func)(*args, **kwargs)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column, divisor: int | Column) -> Column:
    """Perform integer division, avoiding the cast to double that ``/`` applies."""
    return call_function("div", dividend, lit(divisor))


def evaluate_once(**exprs: Column) -> Column:
    """Wrap named expressions for ``select`` so that each is evaluated exactly once per row.

    Catalyst inlines a regular alias into every filter that references it, repeating expensive text
    searches. It never inlines generator output, so this uses a generator that yields a single row.
    """
    return inline(array(struct(*[expr.alias(name) for name, expr in exprs.items()])))
