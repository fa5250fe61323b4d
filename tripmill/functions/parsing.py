"""Strict parsing of strings into typed values, and CSV line splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Accepted input formats. A plain cast would also accept '1f', 'Infinity' or a bare year.
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
WHOLE_NUMBER_PATTERN = r"\A *[+-]?\d+(\.0)? *\z"
DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
TIMESTAMP_PATTERN = r"\A *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d *\z"
DATE_OR_TIMESTAMP_PATTERN = r"\A *\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)? *\z"
BOOLEAN_PATTERN = r"(?i)\A *(true|false) *\z"
PARSEABLE_TYPES = (
    StringType(),
    LongType(),
    DoubleType(),
    BooleanType(),
    TimestampNTZType(),
)

# Strings that represent a missing value in CSV files.
NULL_MARKERS = ("", "NA", "NaN")

# Match a comma and capture the next field without its enclosing quotes. Possessive quantifiers
# prevent a regex stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'(?<=")[^"]*+(?:""[^"]*+)*+(?="(?:,|\z))'
_CSV_FIELD_PATTERN = rf',"?({_QUOTED_FIELD_PATTERN}|(?<!")[^,]*+)'


def parse_as(text: Column, data_type: DataType, tolerant: bool = False) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid input.

    If ``tolerant``, timestamps may have fractional seconds, and date-only values mean midnight.
    """
    match data_type:
        case StringType():
            return text
        case LongType():
            integer_part = F.substring_index(text, ".", 1)
            return F.when(
                text.rlike(WHOLE_NUMBER_PATTERN), integer_part.try_cast(data_type)
            )
        case DoubleType():
            return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
        case BooleanType():
            return F.when(text.rlike(BOOLEAN_PATTERN), text.try_cast(data_type))
        case TimestampNTZType():
            pattern = DATE_OR_TIMESTAMP_PATTERN if tolerant else TIMESTAMP_PATTERN
            return F.when(text.rlike(pattern), text.try_cast(data_type))
    raise TypeError(f"no text form for {data_type.simpleString()}")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    unescaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(line.contains('""'), unescaped)
        .otherwise(fields)
    )
