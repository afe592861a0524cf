"""Quoting and escaping for Spark SQL identifiers and string literals."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The column with exactly this name, also when it holds a dot, as ``Sales.OrderDate`` does."""
    return col(quoted(name))


def text_literal(text: str) -> str:
    """Escape ``text`` as a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
