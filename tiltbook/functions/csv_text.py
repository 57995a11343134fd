"""Parse and format CSV text inside the JVM.

Spark's CSV reader cannot skip a preamble, distinguish lines with too many cells from those with too
few, or use a different header per file, so exports are parsed with string functions. These helpers
take and return SQL expressions, so they can be nested inside ``filter`` and ``transform``.
"""

from collections.abc import Sequence

from tiltbook.functions.literals import format_sql_literals

# Cell values that are treated as null.
NULL_TOKENS = ("", "N/A", "NA", "#N/A", "NaN")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long cells.
_CELL_PATTERN = ',((?:"[^"]*+"?)*+[^,]*+)'
_QUOTED_PREFIX_PATTERN = '^"((?:[^"]++|"")*+)"?'


def split_lines_sql(text: str) -> str:
    """Split file contents into lines, stripping the byte-order mark and LF or CRLF endings."""
    body = f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substring({text}, 2), {text})"
    return rf"split(replace({body}, '\r\n', '\n'), '\n')"


def split_cells_sql(line: str) -> str:
    """Split a line into unquoted, untrimmed cells. An unclosed quote extends to the line's end."""
    return f"""if(contains({line}, '"'), {_split_quoted_cells_sql(line)}, split({line}, ','))"""


def unquote_line_sql(line: str) -> str:
    """Unquote a line for ``split_unquoted_cells_sql``.

    If the line contains quotes, each cell is prefixed with a line feed instead of comma-delimited.
    """
    newline_delimited = (
        rf"concat('\n', array_join({_split_quoted_cells_sql(line)}, '\n'))"
    )
    return f"""if(contains({line}, '"'), {newline_delimited}, {line})"""


def split_unquoted_cells_sql(line: str) -> str:
    """Split the output of ``unquote_line_sql`` into cells. Avoids lambdas to allow codegen."""
    return rf"if(startswith({line}, '\n'), split(substring({line}, 2), '\n'), split({line}, ','))"


def count_cells_sql(line: str) -> str:
    """Count the cells in a line, which is cheaper than splitting it."""
    quoted_count = f"regexp_count(concat(',', {line}), '{_CELL_PATTERN}')"
    unquoted_count = (
        f"octet_length({line}) - octet_length(replace({line}, ',', '')) + 1"
    )
    return f"""if(contains({line}, '"'), {quoted_count}, {unquoted_count})"""


def has_at_most_cells_sql(line: str, max_cells: str) -> str:
    """Check that a line has at most ``max_cells`` cells.

    Most lines have fewer than ``max_cells`` commas, which short-circuits the full count.
    """
    return f"(substring_index({line}, ',', {max_cells}) = {line} OR {count_cells_sql(line)} <= {max_cells})"


def nullify_cell_sql(cell: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Return the text of a data cell, or null if it is one of ``null_tokens``."""
    return f"if({cell} IN ({format_sql_literals(null_tokens)}), NULL, {cell})"


def format_csv_line_sql(cells: str) -> str:
    """Format an array of strings as a CSV line, quoting where needed and leaving nulls empty."""
    special_chars = r"""r'[",\r\n]'"""
    quoted = f"""if(cell RLIKE {special_chars}, concat('"', replace(cell, '"', '""'), '"'), cell)"""
    return f"""array_join(
        if(array_join({cells}, '') RLIKE {special_chars}, transform({cells}, cell -> {quoted}), {cells}),
        ',', '')"""


def _split_quoted_cells_sql(line: str) -> str:
    unquoted = (
        f"""replace(regexp_replace(raw, '{_QUOTED_PREFIX_PATTERN}', '$1'), '""', '"')"""
    )
    return f"""transform(
        regexp_extract_all(concat(',', {line}), '{_CELL_PATTERN}', 1),
        raw -> if(startswith(raw, '"'), {unquoted}, raw))"""
