"""Guards for non-finite doubles, and exact decimal arithmetic for monetary amounts."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_LIMIT = 1e15


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; null returns null. Relies on Spark ordering NaN above infinity."""
    return F.abs(as_column(column).cast("double")) < float("inf")


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing non-finite values with null."""
    return F.when(is_finite(column), as_column(column).cast("double"))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. Return null if any condition is null."""
    return sum((condition.cast("int") for condition in conditions), start=F.lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round a double half up to exact cents; return null unless it is finite with magnitude below ``MONEY_LIMIT``."""
    return F.when(F.abs(amount) < MONEY_LIMIT, as_column(amount).try_cast(MONEY_TYPE))


def share_in_cents(amount: Column | str, rate: Decimal) -> Column:
    """Multiply an amount by a rate in decimal arithmetic, rounding both the amount and the product half up to cents."""
    return F.round(round_to_cents(amount) * F.lit(rate), 2).cast(MONEY_TYPE)
