"""Expressions for parsing CSV text stored in a column.

The format is RFC 4180 with LF or CRLF line endings. Spaces within fields are preserved. Empty lines
and a leading byte-order mark are ignored. A quote opens a quoted field only at the start of a field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rlike,
)

from starplate.functions.sql import literal

# All repeated groups are possessive, so matching takes linear time and long fields cannot overflow the stack.
_FIELD_START = r"(?:(?<![^,\n])|(?<=\A\ufeff))"
_QUOTED_BODY = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"?+)?+(?>[^,]*)'
# Matches plain text, quoted fields, stray quotes and bare carriage returns, up to a line ending.
_RECORD = rf'(?!\A\ufeff)(?:[^"\r\n]+|{_FIELD_START}"{_QUOTED_BODY}"?|"|\r(?!\n))++'
# Matches plain text, closed quoted fields and stray quotes, up to an unclosed opening quote.
_UNCLOSED_QUOTE = rf'\A(?:[^"]+|{_FIELD_START}"{_QUOTED_BODY}"|(?!{_FIELD_START})")*+"'

# Accepted format for each type, narrowest type first. Casts alone are more lenient: they
# accept padding, "NaN", "1d" and a bare year.
_INTEGER = r"[+-]?[0-9]++"
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}
# Possible first characters of a value that matches one of TYPE_PATTERNS.
_TYPED_START_CHARS = "+-.0123456789tTfF"
_TYPE_BITS = {data_type: 1 << index for index, data_type in enumerate(TYPE_PATTERNS)}


def split_records(text: Column | str) -> Column:
    """Split file contents into raw CSV records, including the header, without line endings."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column | str) -> Column:
    """Return the header record, or null if the file has no records."""
    return nullif(regexp_extract(text, _RECORD, 0), lit(""))


def ends_inside_quotes(text: Column | str) -> Column:
    """Check whether ``text`` ends inside a quoted field. It must start at a record boundary."""
    return rlike(text, lit(_UNCLOSED_QUOTE))


def split_fields(record: str) -> Column:
    """Split a record into any number of unquoted fields. Empty fields are returned as ``''``."""
    raw_fields = (
        f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD}),')}, 1)"
    )
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    parsed_fields = (
        f"""transform({raw_fields}, field -> if(field LIKE '"%"', {unquoted}, field))"""
    )
    return expr(
        f"""if(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""
    )


def cast_field_sql(field: str, data_type: str) -> str:
    """Build SQL that casts a field to ``data_type``, returning null for empty or invalid values."""
    if data_type == "string":
        return f"nullif({field}, '')"
    anchored_pattern = literal(rf"\A(?:{TYPE_PATTERNS[data_type]})\z")
    return f"CASE WHEN {field} RLIKE {anchored_pattern} THEN try_cast({field} AS {data_type}) END"


def compatible_types_sql(field: str) -> str:
    """Build SQL for the bitmask of types compatible with a non-empty field. Aggregate per column with bitwise AND."""
    mask = " + ".join(
        f"if({cast_field_sql(field, dtype)} IS NULL, 0, {bit})"
        for dtype, bit in _TYPE_BITS.items()
    )
    return f"if(contains('{_TYPED_START_CHARS}', left({field}, 1)), {mask}, 0)"


def narrowest_type_sql(type_mask: str) -> str:
    """Build SQL for the narrowest type name in a ``compatible_types_sql`` mask, or ``string`` if it is 0 or null."""
    when_clauses = " ".join(
        f"WHEN {type_mask} & {bit} > 0 THEN '{dtype}'"
        for dtype, bit in _TYPE_BITS.items()
    )
    return f"CASE {when_clauses} ELSE 'string' END"
