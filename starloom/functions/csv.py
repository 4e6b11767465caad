"""Parsing of raw CSV lines into fields.

Spark's CSV reader silently repairs malformed quoting and supports only one null value. Malformed lines must be
rejected with a reason, so the format is defined here as a regular expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values parsed as null, whether quoted or not.
NULL_VALUES = ("NULL", "null", "")

# Matches one field and its trailing comma. For malformed quoting, only the opening quote is captured, which is
# never a valid field. Possessive quantifiers prevent stack overflows on long lines.
_FIELD_PATTERN = r' *+("[^"]*+(?:""[^"]*+)*+"(?= *+,)|"|[^,]*+)[^,]*+,'


def split_fields(line: Column) -> Column:
    """Split a CSV line into raw fields."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def count_fields(raw_fields: Column) -> Column:
    """Return the field count, or null if a quote is unclosed or text follows a closing quote."""
    return F.when(~F.array_contains(raw_fields, '"'), F.array_size(raw_fields))


def parse_field_values(raw_fields: Column) -> Column:
    """Trim each field, strip enclosing quotes, unescape doubled quotes and convert `NULL_VALUES` to null."""
    null_tokens = [*NULL_VALUES, *(f'"{token}"' for token in NULL_VALUES)]

    def parse_field(raw: Column) -> Column:
        unquoted = F.replace(
            F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(raw.isin(null_tokens), None)
            .when(raw.startswith('"'), unquoted)
            .otherwise(raw)
        )

    return F.transform(raw_fields, lambda raw: parse_field(F.trim(raw)))
