"""SQL fragments that parse CSV text into cells and cast them to warehouse types.

Spark's CSV reader applies one schema by position to all files, and cannot distinguish a
missing cell from an empty one. Landing files each have their own header and are rejected
if a record has extra cells, so they are parsed with Spark's string functions instead.
"""

from __future__ import annotations

from barmill.schemas import PRICE

# A quote opens a quoted section only at the start of a cell. Possessive quantifiers keep
# matching linear, even when a file is truncated inside quotes.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_IN_QUOTES}"?+)?+[^,\r\n]*+'
RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_QUOTED_CELL = rf'(?s)^"({_IN_QUOTES})"?(.*)'
_WITH_EXPONENT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+\s*$"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"


def strip_bom(text: str) -> str:
    """Strip the leading byte-order mark from a file's text."""
    return rf"trim(leading '\uFEFF' from {text})"


def first_record(text: str) -> str:
    """Extract the first non-empty record, or an empty string if there is none."""
    return f"regexp_extract({text}, r'{RECORD}', 0)"


def split_records(text: str) -> str:
    """A text's non-empty records. Without quotes or carriage returns, they are simply its lines."""
    needs_regex = rf"""contains({text}, '"') or contains({text}, '\r')"""
    return rf"if({needs_regex}, regexp_extract_all({text}, r'{RECORD}', 0), array_remove(split({text}, '\n'), ''))"


def chunk_records(text: str, size: int) -> str:
    """Split text into chunks of ``size`` non-empty records. The last chunk may be smaller."""
    return rf"regexp_extract_all({text}, r'(?:{RECORD}[\r\n]*+){{1,{size}}}+', 0)"


def cells(record: str) -> str:
    """Split a record into cells and unquote them."""
    unescaped = f"""replace(regexp_extract(part, r'{_QUOTED_CELL}', 1), '""', '"')"""
    suffix = f"regexp_extract(part, r'{_QUOTED_CELL}', 2)"
    raw_cells = f"regexp_extract_all(concat(',', {record}), r',({_CELL})', 1)"
    unquoted = f"""transform({raw_cells}, part -> if(startswith(part, '"'), concat({unescaped}, {suffix}), part))"""
    return f"""if(contains({record}, '"'), {unquoted}, split({record}, ','))"""


def quoted(text: str) -> str:
    """Format text as a CSV cell, quoting it if a reader could misparse or trim it."""
    escaped = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return rf"""if({text} rlike r'[",\r\n]|^\s|\s$', {escaped}, {text})"""


def as_date(cell: str) -> str:
    """Parse the cell's leading ``YYYY-MM-DD``; null if it is not a valid date."""
    return f"if({cell} rlike r'{_ISO_DATE}', try_cast(left({cell}, 10) as date), null)"


def as_text(cell: str, max_length: int) -> str:
    """Return the cell unchanged, or null if it is empty or longer than ``max_length``."""
    return f"if({cell} != '' and length({cell}) <= {max_length}, {cell}, null)"


def as_price(cell: str) -> str:
    """Cast the cell to a four-decimal price; null if it is non-numeric or overflows."""
    return f"try_cast({_zero_if_negligible(cell)} as {PRICE.simpleString()})"


def as_volume(cell: str) -> str:
    """Cast the cell to bigint, truncating any fraction; null if it is non-numeric or overflows."""
    number = _zero_if_negligible(cell)
    # Truncate digits beyond the cast's scale first, so trailing nines do not round up.
    truncated = rf"if(length({cell}) > 19, regexp_replace({number}, r'(\.\d{{19}})\d+\s*$', '$1'), {number})"
    integer_part = f"try_cast(try_cast({truncated} as decimal(38,19)) as bigint)"
    return rf"if({cell} rlike r'^\d{{1,18}}\z', try_cast({cell} as bigint), {integer_part})"


def _zero_if_negligible(cell: str) -> str:
    # Casting a value like 1e-99999999 to decimal is slow because it expands every digit.
    has_exponent = f"(contains({cell}, 'e') or contains({cell}, 'E')) and {cell} rlike r'{_WITH_EXPONENT}'"
    return f"if({has_exponent} and abs(try_cast({cell} as double)) < 1e-9, '0', {cell})"
