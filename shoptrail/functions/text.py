"""Column expressions for parsing strings and CSV lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    expr,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

# Spark's cast also accepts "12d", "inf" and hexadecimal, which are not valid prices.
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PATTERN = rf"^ *(?:{DECIMAL_PATTERN}|[+-]?(?:NaN|Infinity)) *\z"

# An RFC 4180 field. Possessive quantifiers keep a long field from overflowing the regex stack.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'
# A field with no embedded commas or quotes.
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def parse_price(text: Column) -> Column:
    """Parse a string as a double, ignoring surrounding spaces; return null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_csv_line(line: Column) -> Column:
    """Check whether a line or multiline record has valid RFC 4180 quoting."""
    return line.rlike(rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes; return null if quoting violates RFC 4180."""
    return when(~line.contains('"'), split(line, ",")).when(
        is_csv_line(line),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),")),
    )


def unquote_sql(field: str) -> str:
    """Build SQL that unquotes a ``split_csv_line`` field given as a SQL expression."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""


def csv_value(field: str) -> Column:
    """Unquote a ``split_csv_line`` field given as a SQL expression; return null if empty."""
    return expr(f"nullif({unquote_sql(field)}, '')")


def decode_csv_line(line: Column, positions: Column) -> Column:
    """Parse a line into ``width`` (field count) and ``texts`` (``csv_value`` at each position).

    Malformed quoting yields nulls. Embedded commas and quotes are rare, so most lines take a fast
    path that strips quotes and splits. Higher-order functions do the rest: one expression per
    column would make Spark's generated method too large to JIT-compile, leaving the JVM to
    interpret it for every line.
    """
    is_simple = line.rlike(rf"^{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+\z")
    fields = (
        when(~line.contains('"'), split(line, ","))
        .when(is_simple, split(replace(line, lit('"')), ","))
        .otherwise(transform(split_csv_line(line), _unquote))
    )

    def select_fields(values: Column) -> Column:
        texts = transform(positions, lambda index: blank_to_null(get(values, index)))
        return struct(array_size(values).alias("width"), texts.alias("texts"))

    # A single-element array binds the fields to a lambda variable, so they are evaluated only once.
    return transform(array(fields), select_fields)[0]


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
