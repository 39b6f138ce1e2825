"""Column expression helpers. A string passed in place of a Column is parsed as a Spark SQL expression."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a SQL expression string to a Column, passing an existing Column through unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def named(**exprs: ColumnOrName) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [column(expr).alias(name) for name, expr in exprs.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*named(**fields))


def filled(col: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    col = column(col)
    return F.when(col != "", col)


def is_null_or_empty(col: ColumnOrName) -> Column:
    """Check whether the value is null or an empty string."""
    return F.coalesce(column(col), F.lit("")) == ""


def holds(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(column(condition), F.lit(False))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~F.equal_null(column(left), column(right))


def is_in(value: ColumnOrName, options: Iterable[str]) -> Column:
    """Check whether the value is in ``options``. Returns null for null input."""
    return column(value).isin(*options)


def is_not_in(value: ColumnOrName, options: Iterable[str]) -> Column:
    """Check whether the value is not in ``options``. Returns true for null input."""
    return ~holds(is_in(value, options))


def array_or_empty(array_col: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(column(array_col), F.array())


def sorted_distinct(array_col: ColumnOrName) -> Column:
    """Return the distinct non-null elements in ascending order, or an empty array for null input."""
    return F.sort_array(F.array_distinct(F.array_compact(array_or_empty(array_col))))


def lookup(mapping: Mapping[str, object], key: ColumnOrName) -> Column:
    """Look up the key in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)),
        column(key),
    )


def first_matching_label(
    conditions: Mapping[str, ColumnOrName], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    return F.coalesce(
        *(F.when(column(condition), label) for label, condition in conditions.items()),
        F.lit(default)
    )


def all_matching_labels(conditions: Mapping[str, ColumnOrName]) -> Column:
    """Return the labels of all true conditions as an array."""
    return F.array_compact(
        F.array(
            *(
                F.when(column(condition), label)
                for label, condition in conditions.items()
            )
        )
    )
