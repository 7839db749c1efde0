"""Explicit schema definitions. Schemas are never inferred from data."""

# CSV fields in positional order. Header rows are never used to map columns.
CSV_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity_text",
    "invoice_date",
    "price_text",
    "customer_id",
    "country",
)

# Quantity is parsed twice: as a double for revenue and as an integer for unit counts.
TYPED_LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity double, units int, "
    "invoice_date string, unit_price double, customer_id string, country string"
)
LINE_COLUMNS = tuple(field.split()[0] for field in TYPED_LINE_SCHEMA.split(", "))

# Lineage columns: the source file and line number of an ingested line.
LINE_LOCATION_SCHEMA = "file_id bigint, line_no bigint"
LOCATION_COLUMNS = ("file_id", "line_no")

SOURCE_TABLES = {
    "invoice_csv": f"{LINE_LOCATION_SCHEMA}, delivered_at timestamp, line_text string",
    "invoice_lines": f"{TYPED_LINE_SCHEMA}, received_at timestamp",
    "restated_lines": f"{TYPED_LINE_SCHEMA}, received_at timestamp, revision int, voided boolean",
    "totals_tsv": "report string, period_start date, line_text string",
}
