"""Helpers that operate on multiple DataFrame columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, upper
from pyspark.sql.types import StringType


def uppercase_text(rows: DataFrame) -> DataFrame:
    """Uppercase every string column, including ids, using full Unicode case mapping. Values are not trimmed."""
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns({name: upper(rows[name]) for name in string_columns})


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter that references it, which would,
    for example, tokenize a line once per condition. A single-row generator acts as an optimization barrier.
    """
    if not columns:
        return rows
    fields = [expr.alias(name) for name, expr in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))
