"""Strict parsing of individual CSV lines.

Spark's CSV reader expects one schema for all files and tolerates malformed quoting. Landing files
each have their own header and must conform to RFC 4180, so their lines are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and non-recursive, regardless of line length.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",\r]*+))'
_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_QUOTED_LINE_PATTERN = r'((?:"[^"]*+"|[^"\r\n]++|"|\r(?!\n))*+)(?:\r?\n|\z)'

# Patterns for type inference, narrowest type first.
_TYPE_PATTERNS = {
    "boolean": r"^(true|false)\z",
    "bigint": r"^[+-]?\d++\z",
    "double": r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z",
}

LINE_END_PATTERN = r"\r?\n"


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cell values, returning null if the line is malformed."""
    is_simple_line = ~line.contains('"') & ~line.contains("\r")
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    cells = F.transform(raw_cells, _unquote)
    return F.when(is_simple_line, F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), cells
    )


def split_csv_lines(body: Column) -> Column:
    """Split file contents on line breaks outside quoted fields."""
    return F.regexp_extract_all(body, F.lit(_QUOTED_LINE_PATTERN), 1)


def parse_header(body: Column) -> Column:
    """Return the field names from a file's first line, or null if that line is malformed."""
    first_line = F.regexp_replace(F.substring_index(body, "\n", 1), r"\r\z", "")
    return split_cells(first_line)


def matches_header(cells: Column, header: Column) -> Column:
    """Return true if a line and its header are both valid and have the same number of cells."""
    return F.coalesce(F.array_size(cells) == F.array_size(header), F.lit(False))


def value_type(text: Column) -> Column:
    """Infer a cell's narrowest type (boolean, bigint, double or string), or null if empty."""
    inferred_type = F.when(text == "", None)
    for type_name, pattern in _TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(text.rlike(pattern), type_name)
    return inferred_type.otherwise("string")


def typed_value(text: Column, type_name: str) -> Column:
    """Cast a cell to ``type_name``, returning null if it is empty or invalid for that type."""
    if type_name == "string":
        return F.when(text != "", text)
    return F.when(text.rlike(_TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)
