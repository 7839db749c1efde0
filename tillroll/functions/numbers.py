"""Column expressions for numeric parsing and monetary arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, log2, when

from tillroll.functions.columns import ColumnOrName, as_column

MONEY_DECIMAL_PLACES = 4

# The only strings without digits that Java parses as doubles. Spark's cast accepts more.
_NON_FINITE_LITERALS = ("NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity")


def parse_double(text: ColumnOrName) -> Column:
    """Parse Java double syntax (`1e1`, `1.5d`, `NaN`; not `inf` or `nan`), or return null."""
    text = as_column(text)
    return when(
        text.rlike("[0-9]") | text.isin(*_NON_FINITE_LITERALS), text.try_cast("double")
    )


def parse_integer(text: ColumnOrName, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits as `integer_type`; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(integer_type))


def is_finite(number: ColumnOrName) -> Column:
    """Return whether `number` is neither NaN nor infinite. Spark orders NaN above infinity."""
    number = as_column(number)
    return (number > float("-inf")) & (number < float("inf"))


def is_positive_finite(number: ColumnOrName) -> Column:
    """Return whether `number` is positive and finite, as required for a valid price."""
    number = as_column(number)
    return (number > 0) & (number < float("inf"))


def finite_amount() -> Column:
    """Return `quantity * unit_price`, or null if the result is null, NaN or infinite."""
    amount = col("quantity") * col("unit_price")
    return when(is_finite(amount), amount)


def magnitude(amount: ColumnOrName) -> Column:
    """Bucket finite amounts by magnitude: 0 below 256, then one bucket per factor of 256.

    Sums that must support retractions are kept per bucket. Retracting an outlier, such as a
    barcode entered as a quantity, then leaves no rounding error in the sum of normal amounts.
    """
    return floor(log2(greatest(F.abs(amount), lit(1.0))) / 8).cast("int")


def round_money(amount: ColumnOrName) -> Column:
    """Round `amount` to remove floating-point error that varies with summation order."""
    return F.round(amount, MONEY_DECIMAL_PLACES)


def sum_money(amount: ColumnOrName) -> Column:
    """Return the rounded sum of `amount`, or 0 if there are no non-null values."""
    return round_money(coalesce(F.sum(amount), lit(0.0)))
