"""Column expressions for price labels, discounts and units-sold labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    regexp_extract,
    regexp_substr,
    substring_index,
    translate,
    when,
)

from shelfwatch.functions.text import extract_digits

# Price columns are decimal(18,2), which leaves this many digits for whole dong.
MAX_PRICE_DIGITS = 16

# The suffix each shop appends to a price expressed in thousands.
SITE_A_LABEL_END = ".000 ₫"
SITE_B_LABEL_END = ".000₫"


def truncated_division(amount: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", amount, lit(divisor))


def format_price_label(price: Column, suffix: str) -> Column:
    """Format a price as the shops display it: 1234500 becomes ``1.234`` followed by ``suffix``."""
    thousands = format_number(truncated_division(price, 1000), 0)
    return concat(translate(thousands, ",", "."), lit(suffix))


def parse_price_label(label: Column) -> Column:
    """Parse all digits of a price label as one number; return null if there are none or too many."""
    amount = regexp_substr(
        extract_digits(label), lit(rf"\A[0-9]{{1,{MAX_PRICE_DIGITS}}}\z")
    )
    return amount.cast("bigint")


def parse_min_price(label: Column) -> Column:
    """Parse a price, or the lower bound of a range such as ``180k - 260k``, defaulting to 0."""
    return coalesce(parse_price_label(substring_index(label, "-", 1)), lit(0))


def market_discount(price: Column, market_price: Column) -> Column:
    """Return the discount from the market price as a negative integer percentage, or 0 if none."""
    percent = (price - market_price).cast("double") / market_price * 100
    return when(
        (market_price != 0) & (price < market_price), percent.try_cast("int")
    ).otherwise(0)


def percent_off(original_price: Column, sale_price: Column) -> Column:
    """Return the exact percentage off, rounded HALF_UP to two places; 0 unless both are positive."""
    original_decimal = original_price.cast("decimal(19,0)")
    discount = original_decimal - sale_price.cast("decimal(19,0)")
    numerator = F.abs(discount) * 20000 + original_decimal
    percent = (
        (numerator - numerator % (original_decimal * 2)) / (original_decimal * 200)
    ).cast("decimal(22,2)")
    signed_percent = when(discount < 0, -percent).otherwise(percent)
    return (
        when((original_price > 0) & (sale_price > 0), signed_percent)
        .otherwise(0)
        .cast("decimal(22,2)")
    )


def parse_sold_count(label: Column, plain_count: Column, abbreviated: bool) -> Column:
    """Return a snapshot's sold count: ``sold_units`` if abbreviated, else ``plain_count``; 0 if null."""
    return coalesce(
        sold_units(label).try_cast("int") if abbreviated else plain_count, lit(0)
    )


def sold_units(label: Column) -> Column:
    """Parse a count such as ``3,4k``; return 0 if there is no number, or null if it is unparseable."""
    normalized_label = translate(label, ",KM", ".km")
    pattern = r"([0-9.]++)\p{IsWhite_Space}*+([km]?)"
    number = regexp_extract(normalized_label, pattern, 1)
    suffix = regexp_extract(normalized_label, pattern, 2)
    multiplier = when(suffix == "k", 1e3).when(suffix == "m", 1e6).otherwise(1.0)
    units = number.try_cast("double") * multiplier
    return when(number == "", 0).when(units < 2.0**63, units.try_cast("bigint"))
