"""Column functions for quantities: unsigned integers of up to 256 bits, sent by nodes as `0x`-prefixed hex.

No Spark numeric type is that wide, so exact values are stored as decimal strings. Malformed input parses to null.
Everything except `as_decimal_text_in_batches` runs in the JVM.
"""

from decimal import Decimal
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    coalesce,
    concat,
    conv,
    date_from_unix_date,
    expr,
    floor,
    java_method,
    lit,
    lpad,
    negate,
    octet_length,
    pmod,
    regexp_replace,
    struct,
    substring,
    when,
)

# Use possessive quantifiers: backtracking through zero padding would cost more than the parsing itself.
_QUANTITY_PATTERN = r"\A0[xX]\p{XDigit}{1,64}+\z"
_UINT64_QUANTITY_PATTERN = r"\A0[xX](?=.)0{0,48}+\p{XDigit}{0,16}+\z"

# Apache Commons Lang ships with Spark; this method parses hex strings of any length.
_BIG_INTEGER_PARSER = ("org.apache.commons.lang3.math.NumberUtils", "createBigInteger")

# Four 24-digit limbs hold the 78 digits of a 256-bit value, with headroom to sum 10^14 values.
_NUM_LIMBS = 4
_LIMB_DIGITS = 24
_LIMB_SUM_TYPE = "decimal(38,0)"

_SECONDS_PER_DAY = 86_400
_MAX_EPOCH_SECONDS = 253_402_300_799


def is_quantity(text: Column) -> Column:
    """Check whether `text` is `0x` followed by 1 to 64 hex digits (case-insensitive). Null input returns null."""
    return text.rlike(_QUANTITY_PATTERN)


def _uint64_to_decimal_string(text: Column) -> Column:
    return when(
        text.rlike(_UINT64_QUANTITY_PATTERN), conv(substring(text, 3, 64), 16, 10)
    )


def as_bigint(text: Column) -> Column:
    """Parse a quantity as bigint, returning null for values >= 2^63."""
    return _uint64_to_decimal_string(text).try_cast("bigint")


def as_int(text: Column) -> Column:
    """Parse a quantity as int, returning null for values >= 2^31."""
    return _uint64_to_decimal_string(text).try_cast("int")


def as_decimal_text(text: Column) -> Column:
    """Convert a quantity to an exact decimal string without leading zeros."""
    uint256_decimal = call_function(
        "transform", array(text), expr(_uint256_to_decimal_sql())
    )[0]
    return coalesce(
        _uint64_to_decimal_string(text), when(is_quantity(text), uint256_decimal)
    )


def as_decimal_text_in_bulk(text: Column) -> Column:
    """Convert a quantity to a decimal string via JVM reflection, for rows written directly to a sink.

    Four times as fast as `as_decimal_text` on 256-bit values, but Spark treats reflective calls as non-deterministic,
    which prevents predicate pushdown for downstream filters.
    """
    return when(is_quantity(text), java_method(*map(lit, _BIG_INTEGER_PARSER), text))


def as_decimal_text_in_batches(text: Column) -> Column:
    """Convert a quantity to a decimal string with an Arrow UDF, for columns of mostly large values such as signatures.

    Python integers convert these faster than the Spark string functions in `as_decimal_text`, and filters on other
    columns are still pushed down. Cannot be used inside a higher-order function's lambda.
    """

    def hex_to_decimal(quantities: pa.Array) -> pa.Array:
        hex_strings = quantities.to_numpy(zero_copy_only=False)
        return pa.array(
            [text and str(int(text, 16)) for text in hex_strings], pa.string()
        )

    return arrow_udf(hex_to_decimal, "string")(when(is_quantity(text), text))


@cache
def _uint256_to_decimal_sql() -> str:
    """Build a SQL lambda that converts a quantity to a decimal string.

    The quantity is split into ten limbs of seven hex digits. Each group of nine decimal digits is then a fixed weighted
    sum of the limbs plus the carry from the next lower group, which fits in a bigint.
    """

    def bind_variable(name: str, value: str, body: str) -> str:
        return f"aggregate(array(), {value}, (same, none) -> same, {name} -> {body})"

    def build_group_sum(index: int) -> str:
        weights = (16 ** (7 * limb) // 10 ** (9 * index) % 10**9 for limb in range(10))
        products = [
            f"limbs[{limb}] * {weight}L"
            for limb, weight in enumerate(weights)
            if weight
        ]
        return " + ".join(products + [f"sum{index - 1} div {10**9}L"] * (index > 0))

    groups = (
        f"lpad(string(sum{index} % {10**9}L), 9, '0')" for index in reversed(range(9))
    )
    body = f"trim(LEADING '0' FROM concat({', '.join(groups)}))"
    for index in reversed(range(9)):
        body = bind_variable(f"sum{index}", build_group_sum(index), body)
    limbs = ", ".join(
        f"bigint(conv(substr(digits, {64 - 7 * limb}, 7), 16, 10))"
        for limb in range(10)
    )
    return "quantity -> " + bind_variable(
        "digits",
        "lpad(substr(quantity, 3), 70, '0')",
        bind_variable("limbs", f"array({limbs})", body),
    )


def as_double(text: Column) -> Column:
    """Convert a quantity to the nearest double."""
    return as_decimal_text(text).cast("double")


def as_epoch_seconds(text: Column) -> Column:
    """Parse a timestamp quantity as epoch seconds, returning null after the year 9999."""
    seconds = as_bigint(text)
    return when(seconds <= _MAX_EPOCH_SECONDS, seconds)


def div(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero and exact over the full bigint range."""
    return call_function("div", dividend, lit(divisor))


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))


def exact_sum(decimal_text: Column, sign: Column | int = 1) -> Column:
    """Aggregate `sign * decimal_text` into an exact sum, returned as a decimal string of any length. Nulls count as 0.

    Each value is split into limbs that Spark sums natively, with map-side partial aggregation.
    Carries are propagated once per group, and only if a value needs more than one limb.
    """

    def sum_limb(index: int) -> Column:
        digits = substring(decimal_text, -(index + 1) * _LIMB_DIGITS, _LIMB_DIGITS)
        return F.sum(
            when(
                octet_length(decimal_text) > index * _LIMB_DIGITS,
                digits.cast(_LIMB_SUM_TYPE) * sign,
            )
        )

    limb_sums = [sum_limb(index) for index in range(_NUM_LIMBS)]
    limbs = [coalesce(total, lit(0).cast(_LIMB_SUM_TYPE)) for total in limb_sums]
    positive, negative = (
        _propagate_carries(array(*signed_limbs))
        for signed_limbs in (limbs, map(negate, limbs))
    )
    multi_limb_sum = coalesce(positive, concat(lit("-"), negative))
    return when(limb_sums[1].isNull(), limbs[0].cast("string")).otherwise(
        multi_limb_sum
    )


def _propagate_carries(limbs: Column) -> Column:
    """Combine limbs (least significant first) into a decimal string, or return null if the result is negative."""
    base = lit(Decimal(10**_LIMB_DIGITS))

    def add_limb(acc: Column, limb: Column) -> Column:
        total = acc["carry"] + limb
        remainder = pmod(total, base)
        return struct(
            div(total - remainder, base).alias("carry"),
            concat(
                lpad(remainder.cast("string"), _LIMB_DIGITS, "0"), acc["digits"]
            ).alias("digits"),
        )

    def finish(acc: Column) -> Column:
        digits = concat(acc["carry"].cast("string"), acc["digits"])
        return when(acc["carry"] >= 0, regexp_replace(digits, "^0+(?=.)", ""))

    initial_value = struct(
        lit(0).cast("bigint").alias("carry"), lit("").alias("digits")
    )
    return aggregate(limbs, initial_value, add_limb, finish)
