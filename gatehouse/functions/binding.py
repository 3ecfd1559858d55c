"""Naming a value inside an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Apply ``expression`` to ``value``, computing the value once however often it is mentioned.

    This serves inside the branch of a ``when``, where a column of its own would be computed for every row.
    """
    return transform(array(value), lambda bound: expression(bound))[0]
