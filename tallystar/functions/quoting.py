"""Quoting helpers for Spark SQL identifiers and string literals."""


def identifier(name: str) -> str:
    """Quote a column, table or database name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
