"""Shared helpers for building column expressions.

Long formulas in this package are written as Spark SQL strings. They are more readable than chained ``Column``
operators and avoid the several JVM calls that each operator requires.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A column name, a SQL expression, or a number.
Sql = str | float


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def term(value: Sql) -> str:
    """Format a value as a SQL operand. Numbers become double literals, since a bare ``0.1`` parses as a decimal."""
    sql = value if isinstance(value, str) else f"{float(value)!r}D"
    return sql if re.fullmatch(r"[\w.]+", sql) else f"({sql})"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def is_false_or_null(condition: Column) -> Column:
    """Return true where a condition is false or null."""
    return ~condition.eqNullSafe(True)


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check a row fails, or null if all checks pass."""
    return F.coalesce(
        *(F.when(condition, None).otherwise(name) for name, condition in checks.items())
    )


def row_digest(columns: Iterable[str]) -> Column:
    """Return a row hash that can be summed into an order-independent checksum.

    Equal multisets of rows have equal sums, and collisions are very unlikely. Spark's hash functions skip nulls,
    so each column's null flag is hashed as well.
    """
    hash_inputs = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in columns
    )
    return F.expr(f"CAST(xxhash64({hash_inputs}) AS decimal(20, 0))")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def integers_between(first: str, last: str) -> Column:
    """Return the array from ``first`` to ``last`` inclusive. Unlike ``sequence``, a descending range gives null."""
    return F.expr(f"IF({first} <= {last}, sequence({first}, {last}), NULL)")
