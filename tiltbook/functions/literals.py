"""Format Python values as Spark SQL literals for use inside expression strings."""

from collections.abc import Iterable
from datetime import date

# Escape opening braces because Spark substitutes ``${name}`` variables even in string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})


def literal(value: str | date) -> str:
    """Format ``value`` as a SQL date literal or an escaped string literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"'{value.translate(_ESCAPES)}'"


def format_sql_literals(values: Iterable[str | date]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))
