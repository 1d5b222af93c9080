"""Quote and escape Spark SQL identifiers and string literals."""


def quote_identifier(name: str) -> str:
    """Quote an identifier that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote text as a string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
