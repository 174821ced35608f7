"""SQL expressions for parsing CSV headers and fields.

Spark's CSV reader applies one header to every file and trims tabs along with spaces. Column order
varies between timesheet files, so they are read as text and parsed with these expressions.
"""

from shiftpay.functions.fields import ascii_lower, trim_to_null

# Treat a CR at the end of a file as a truncated CRLF line ending.
_LINE_END = r"(?:\r?\n|\r\z)"
_PREAMBLE = rf"^\x{{FEFF}}?(?: *{_LINE_END})*+"
_QUOTED = r'"(?:[^"]++|"")*+"'


def lines(content: str) -> str:
    """Split file content into lines, including blank ones."""
    return f"split({content}, r'{_LINE_END}')"


def header(content: str) -> str:
    """Return the first non-blank line after any byte-order mark, or null if there is none."""
    pattern = rf"{_PREAMBLE}([^\n]*?)(?:{_LINE_END}|\z)"
    return trim_to_null(f"regexp_extract({content}, r'{pattern}', 1)")


def header_line_number(content: str) -> str:
    """Return the 1-based line number of the header."""
    preamble = f"regexp_extract({content}, r'{_PREAMBLE}', 0)"
    return rf"(regexp_count({preamble}, r'\n') + 1)"


def split_raw_fields(line: str) -> str:
    """Split a line into an array of fields, preserving padding and quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ','), r'( *+{_QUOTED} *+|[^,]*+),', 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def value(raw_field: str) -> str:
    """Unquote a field and trim surrounding spaces, returning null if it is empty."""
    trimmed = f"trim({raw_field})"
    is_quoted = rf"""startswith({trimmed}, '"') AND {trimmed} rlike r'^{_QUOTED}\z'"""
    unquoted = (
        f"""trim(replace(substr({trimmed}, 2, length({trimmed}) - 2), '""', '"'))"""
    )
    return f"nullif(if({is_quoted}, {unquoted}, {trimmed}), '')"


def parse_header(header_line: str) -> str:
    """Parse a header line into an array of lowercase column names."""
    fields = split_raw_fields(f"coalesce({header_line}, '')")
    return f"transform({fields}, field -> {ascii_lower(value('field'))})"
