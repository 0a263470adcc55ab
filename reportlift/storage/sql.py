"""Literal quoting for SQL statements, such as DDL, that Spark cannot parameterize."""


def quote(value: object) -> str:
    """Return a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
