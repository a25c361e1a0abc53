"""Small building blocks for column expressions."""

import json
from collections.abc import Callable, Iterable
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, from_json, lit, transform, when

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots and slashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(source: ColumnOrName) -> Column:
    """Resolve a column by its exact name; a ``Column`` is returned unchanged."""
    return col(quote_identifier(source)) if isinstance(source, str) else source


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build one literal from a list or dict; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` with ``value`` evaluated once; in a lambda, each reference would recompute it."""
    return transform(array(value), func)[0]


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, making it safe to negate."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return _tree_reduce(and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return _tree_reduce(or_, list(conditions) or [lit(False)])


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the first matching result, else ``default``."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def _tree_reduce(
    combine: Callable[[Column, Column], Column], terms: list[Column]
) -> Column:
    """Reduce terms as a balanced tree; a linear chain of thousands would overflow the stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(
        _tree_reduce(combine, terms[:middle]), _tree_reduce(combine, terms[middle:])
    )
