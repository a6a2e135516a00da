"""Column expressions used across reports. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: str = "quantity", price: str = "price_at_purchase") -> Column:
    """quantity x price of one order line; NULL when either is NULL, so sums skip it.

    int x decimal(10,2) is decimal(21,2); its sum is decimal(31,2).
    """
    return F.col(quantity) * F.col(price)


# White space trimmed from text values: ASCII white space (\s, which includes tab,
# line feed, vertical tab, form feed, carriage return and space), the separators
# U+001C-U+001F, and the Unicode spaces U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. Listed explicitly instead of a Unicode
# character class, which is slow to load.
WHITE_SPACE = r"[\s\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def normalized_text(col: str | Column) -> Column:
    """Lower-cased text without leading and trailing white space (Unicode); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""))


def as_date(value: str | dt.date | None) -> Column:
    """A date literal, or today's date when value is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def ceil_div(numerator: Column, denominator: int) -> Column:
    """Exact ceiling of an integer column divided by a positive integer."""
    if denominator <= 0:
        raise ValueError("denominator must be positive")
    d = F.lit(denominator).cast("bigint")
    shifted = numerator.cast("bigint") + d - 1
    # floor(a / d) = (a - pmod(a, d)) / d, exact for any integer a when d > 0.
    return ((shifted - F.pmod(shifted, d)) / d).cast("bigint")


def percent_of(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as decimal(38,6), rounded half up once.

    Both are whole amounts in one unit (such as cents). NULL when the denominator is 0
    or NULL. Both sides are widened to decimal(38,0), so Spark's decimal division lands
    on scale 6 directly instead of rounding twice.
    """
    scaled = numerator.cast("decimal(38,0)") * F.lit(100)
    return F.try_divide(scaled, denominator.cast("decimal(38,0)")).cast("decimal(38,6)")


def cents(col: str | Column) -> Column:
    """A money value (scale 2) as a whole number of cents (bigint); NULL stays NULL.

    Sums of money are taken in cents: a decimal sum wider than 18 digits runs on
    arbitrary-precision arithmetic, a bigint sum on plain longs. ANSI mode raises on
    overflow rather than wrapping.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(100)).cast("bigint")


def line_cents(quantity: str = "quantity", price: str = "price_at_purchase") -> Column:
    """quantity x price of one order line in cents; NULL when either is NULL."""
    return F.col(quantity).cast("bigint") * cents(price)


def from_cents(col: str | Column, precision: int = 31) -> Column:
    """Cents back to money as decimal(precision, 2), exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")
