"""Parse raw CSV lines from the `line_text` column into typed invoice lines.

The shop's exports are not standard CSV, so Spark's CSV reader would accept different rows: a comma
separates fields if an even number of double quotes follows it on the line, quotes are kept, and
a record never spans lines. All transformations support batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    when,
)

from tillroll.functions.columns import with_pushdown_barrier
from tillroll.functions.numbers import parse_double, parse_integer
from tillroll.functions.text import trim_padding, strip_enclosing_quotes
from tillroll.schemas import CSV_FIELDS, LINE_COLUMNS

# Any line with this exact prefix is a header, regardless of its position in the file.
HEADER_PREFIX = "InvoiceNo"

# Match each field and its trailing comma in one pass over the line. Quotes are paired from the
# right, so if their count is odd, everything up to the first quote belongs to the first field.
_UNPAIRED_QUOTE_PATTERN = r'\A[^"]*+"(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_FIELD_PATTERN = rf'((?:{_UNPAIRED_QUOTE_PATTERN})?+(?:[^,"]++|"[^"]*+")*+),'


def is_header() -> Column:
    """Check whether `line_text` is a header line."""
    return col("line_text").startswith(HEADER_PREFIX)


def is_short(min_fields: int = len(CSV_FIELDS)) -> Column:
    """Check whether a split line has too few `fields` to be a record."""
    return size("fields") < min_fields


def drop_header_lines(raw_df: DataFrame) -> DataFrame:
    """Drop header lines. Quoted or lower-case headers are not recognised and are kept."""
    return raw_df.filter(~is_header())


def split_quoted_fields(raw_df: DataFrame) -> DataFrame:
    """Split each line into `fields` at commas outside quotes, dropping trailing empty fields."""
    line = col("line_text")
    trimmed = when(line.endswith(","), rtrim(line, lit(","))).otherwise(line)
    quote_aware_fields = regexp_extract_all(
        concat(trimmed, lit(",")), lit(_FIELD_PATTERN)
    )
    fields = when(line.contains('"'), quote_aware_fields).otherwise(split(trimmed, ","))
    return raw_df.withColumn("fields", with_pushdown_barrier(fields))


def drop_short_rows(
    split_df: DataFrame, min_fields: int = len(CSV_FIELDS)
) -> DataFrame:
    """Drop lines with fewer than `min_fields` fields."""
    return split_df.filter(~is_short(min_fields))


def extract_named_fields(split_df: DataFrame) -> DataFrame:
    """Add a string column for each field. Missing fields are null; extra fields are ignored."""
    return split_df.withColumns(
        {name: get("fields", i) for i, name in enumerate(CSV_FIELDS)}
    )


def trim_fields(df: DataFrame, columns: Sequence[str] = CSV_FIELDS) -> DataFrame:
    """Strip leading and trailing spaces and control characters from `columns`."""
    return df.withColumns({name: trim_padding(name) for name in columns})


def unquote_description(df: DataFrame) -> DataFrame:
    """Strip enclosing quotes from `description`. No other field is unquoted."""
    return df.withColumn("description", strip_enclosing_quotes("description"))


def parse_amounts(df: DataFrame) -> DataFrame:
    """Add `quantity` and `unit_price` as doubles; non-numeric values become null."""
    return df.withColumns(
        {
            "quantity": parse_double("quantity_text"),
            "unit_price": parse_double("price_text"),
        }
    )


def parse_units(df: DataFrame) -> DataFrame:
    """Parse the quantity into `units` as a 32-bit integer (accepts `+2` and `002`, not `2.0`)."""
    return df.withColumn("units", parse_integer("quantity_text", "int"))


def parse_typed_fields(split_df: DataFrame) -> DataFrame:
    """Add all typed columns to split lines without dropping any rows."""
    return parse_units(
        parse_amounts(unquote_description(trim_fields(extract_named_fields(split_df))))
    )


def extract_records(raw_df: DataFrame) -> DataFrame:
    """Split raw lines into fields, dropping headers and lines with too few fields."""
    return drop_short_rows(split_quoted_fields(drop_header_lines(raw_df)))


def short_lines(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified non-header lines that have too few fields to parse."""
    return (
        split_quoted_fields(drop_header_lines(raw_df)).filter(is_short()).drop("fields")
    )


def parse_lines(raw_df: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Parse raw lines into typed invoice lines. Malformed numbers become null; the row is kept.

    Only `columns` are parsed, once each. Like `with_pushdown_barrier`, the generator stops
    downstream filters from inlining the parsing expressions, which would make the generated code
    too large for the JVM to compile.
    """
    return parse_typed_fields(extract_records(raw_df)).select(
        inline(array(struct(*columns)))
    )
