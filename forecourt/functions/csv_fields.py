"""Strict parsing of CSV records and their numeric and timestamp fields.

Spark's casts and CSV reader are permissive: they accept "12d" as a number and silently repair
malformed quoting. Ingestion must detect these errors, so the format is validated first.
"""

from pyspark.sql.types import DataType

from forecourt import schemas

# Spark CSV options for RFC 4180: quotes are escaped by doubling, with no other escape character.
DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "multiLine": "true"}

# Match an RFC 4180 field. Possessive quantifiers prevent a stack overflow on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_INTEGER_PATTERN = r"^-?\d+(?:\.0)?\z"
_FLOAT_PATTERN = r"^-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?\z"
_TIMESTAMP_WITH_OFFSET_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[-+](?:[01]\d|2[0123])[012345]\d\z"
)


def is_well_formed(record: str, num_fields: int) -> str:
    """Check whether `record` consists of exactly `num_fields` valid fields."""
    return rf"({record} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z')"


def opens_field(line: str) -> str:
    """Check whether a physical line, read as the start of a record, ends inside a quoted field."""
    return f"({line} RLIKE r'^{_UNCLOSED_QUOTE_PATTERN}')"


def stays_in_field(line: str) -> str:
    """Check whether a physical line that starts inside a quoted field also ends inside one."""
    return rf"""({line} RLIKE r'^{_QUOTED_CONTENT_PATTERN}(?:\z|",{_UNCLOSED_QUOTE_PATTERN})')"""


def closes_record(line: str) -> str:
    """Check whether a physical line that starts inside a quoted field validly ends its record."""
    return rf"""({line} RLIKE r'^{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z')"""


def parse_field(text: str, data_type: DataType) -> str:
    """Parse `text` as `data_type`, returning null if it is malformed.

    Integers may end in ".0". Timestamps look like 2024-05-04T12:31:18-0500 and are converted to UTC.
    """
    if data_type in (schemas.INT, schemas.LONG):
        pattern = _INTEGER_PATTERN
        cast_expr = (
            f"try_cast(substring_index({text}, '.', 1) AS {data_type.simpleString()})"
        )
    elif data_type == schemas.DOUBLE:
        pattern = _FLOAT_PATTERN
        cast_expr = f"try_cast({text} AS double)"
    elif data_type == schemas.TIMESTAMP:
        hhmm = f"try_cast(substring({text}, 20) AS int)"
        offset = f"make_dt_interval(0, int({hhmm} DIV 100), {hhmm} % 100)"
        pattern = _TIMESTAMP_WITH_OFFSET_PATTERN
        cast_expr = f"try_cast(left({text}, 19) AS timestamp_ntz) - {offset}"
    else:
        raise TypeError(f"no CSV form is defined for {data_type.simpleString()}")
    return f"if({text} RLIKE r'{pattern}', {cast_expr}, NULL)"
