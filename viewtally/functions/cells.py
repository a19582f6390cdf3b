"""Column expressions for parsing fields of manually maintained CSV files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

_ID_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*\z"
_CSV_FIELD_PATTERN = r',((?:"[^"]*+")++(?=,|\z)|[^,]*)'
_QUOTED_FIELD_PATTERN = r'(?s)^".*"\z'


def parse_id(field: Column | str) -> Column:
    """Parse a field as a 32-bit integer, allowing a sign and surrounding whitespace. Return null if invalid."""
    return regexp_extract(field, _ID_PATTERN, 1).try_cast("int")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving their quotes.

    ``from_csv`` requires a fixed number of columns, but the column count varies between files.
    """
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes. Return null if the result is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    content = when(field.rlike(_QUOTED_FIELD_PATTERN), unescaped).otherwise(field)
    return when(content != "", content)
