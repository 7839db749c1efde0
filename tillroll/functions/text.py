"""String expressions. Comparisons are bytewise, and null is treated as empty."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column

# Characters trimmed from fields and keys: space (U+0020) and all control characters below it.
TRIM_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))


def has_text(text: ColumnOrName) -> Column:
    """Return whether `text` is non-null and non-empty. Never returns null, so is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null so that aggregates ignore them."""
    return when(has_text(text), as_column(text))


def trim_padding(text: ColumnOrName) -> Column:
    """Trim `TRIM_CHARS` from both ends. Most values are unpadded, so checking first is cheaper."""
    text = as_column(text)
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) > lit(b" "))
    return when(is_trimmed, text).otherwise(btrim(text, lit(TRIM_CHARS)))


def strip_enclosing_quotes(text: ColumnOrName) -> Column:
    """Remove one enclosing pair of double quotes, preserving all other quotes."""
    text = as_column(text)
    is_quoted = text.startswith('"') & text.endswith('"') & (text != '"')
    return when(is_quoted, text.substr(lit(2), length(text) - 2)).otherwise(text)


def sanitize_tsv_field(text: ColumnOrName) -> Column:
    """Replace each tab, CR and LF with a space so that `text` stays in a single TSV field."""
    return translate(text, "\t\r\n", "   ")


def protect_leading_bom(line: ColumnOrName) -> Column:
    """Prepend a newline if `line` starts with a byte order mark (U+FEFF).

    Readers strip a BOM at the start of a file, so the line would otherwise be parsed
    differently depending on its position in the file.
    """
    line = as_column(line)
    return when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(line)


def normalize_text(text: ColumnOrName) -> Column:
    """Remove double quotes and normalize Unicode, case and whitespace so that variants match."""

    # Spark has no built-in function for Unicode NFC normalization.
    @pandas_udf("string")
    def to_nfc_upper(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.upper()

    upper = to_nfc_upper(replace(text, lit('"')))
    return trim(regexp_replace(upper, r"[\x00-\x20\xA0]+", " "))
