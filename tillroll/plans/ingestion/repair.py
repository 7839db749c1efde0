"""Recover malformed lines whose description contains an unquoted comma or a stray quote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, get, size, split

from tillroll.functions.columns import with_pushdown_barrier
from tillroll.functions.dates import parse_invoice_timestamp
from tillroll.functions.text import trim_padding
from tillroll.operators import parsing
from tillroll.schemas import CSV_FIELDS, LOCATION_COLUMNS
from tillroll.sources.tables import read_table

_DESCRIPTION_INDEX = CSV_FIELDS.index("description")
_DATE_INDEX = CSV_FIELDS.index("invoice_date")


def recover_lines(
    raw_lines: DataFrame, keep: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Return the `keep` columns and eight string fields of each recoverable malformed line.

    A line is malformed if the standard split yields no valid date in the date field. Only the
    description is free text, so the other fields are indexed from the start and end of the line.
    The reparsed line is accepted only if its date is valid.
    """
    parsed_date = parse_invoice_timestamp(trim_padding(get("fields", _DATE_INDEX)))
    malformed = (
        parsing.split_quoted_fields(parsing.drop_header_lines(raw_lines))
        .filter(parsed_date.isNull())
        .withColumn("pieces", with_pushdown_barrier(split("line_text", ",")))
    )
    extra_field_count = size("pieces") - len(CSV_FIELDS)
    fields = {
        name: get("pieces", i if i < _DESCRIPTION_INDEX else extra_field_count + i)
        for i, name in enumerate(CSV_FIELDS)
    }
    fields["description"] = array_join(
        F.slice("pieces", _DESCRIPTION_INDEX + 1, extra_field_count + 1), ","
    )
    reparsed = parsing.trim_fields(
        malformed.filter(extra_field_count >= 0).withColumns(fields)
    )
    recovered = reparsed.filter(parse_invoice_timestamp("invoice_date").isNotNull())
    return recovered.select(*keep, *CSV_FIELDS)


def repair_broken_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales lines that reports drop or misparse because of a malformed description."""
    return recover_lines(read_table(spark, data_dir, "invoice_csv"))
