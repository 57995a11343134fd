"""Parse text cells as fractions, numbers and dates.

Each parser takes a column name or a SQL expression. Unparseable text yields null, whether or not
ANSI mode is enabled.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_NUMBER_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def parse_percent(cell: str) -> Column:
    """Parse a percent as a fraction: ``1.25%`` and ``1.25`` both give the double nearest 0.0125."""
    # Appending an exponent divides by 100 without rounding twice. Adding 0 normalises -0.0 to 0.0.
    return F.expr(
        f"try_cast(concat(trim(TRAILING '%' FROM trim({cell})), 'E-2') AS DOUBLE) + 0"
    )


def number(cell: str) -> Column:
    """Parse a finite number in decimal or scientific notation as a double."""
    value = f"try_cast({cell} AS DOUBLE)"
    is_valid = (
        f"{cell} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('infinity')"
    )
    return F.expr(f"if({is_valid}, {value}, NULL)")


def whole_number(cell: str) -> Column:
    """Parse an integer as a bigint."""
    return F.expr(f"try_cast({cell} AS BIGINT)")


def day(cell: str) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.expr(parse_date_sql(cell))


def parse_date_sql(cell: str) -> str:
    """Build the SQL equivalent of ``day``, which can be used inside ``transform``."""
    return f"if({cell} RLIKE r'{_DATE_PATTERN}', try_cast({cell} AS DATE), NULL)"


def parse_percent_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given percent columns as fractions, leaving numeric columns unchanged."""
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return df.withColumns(
        {name: parse_percent(f"`{name}`") for name in columns if name in string_columns}
    )
