"""Exact decimal arithmetic on sensor readings that arrive as doubles.

Each reading is interpreted as its shortest decimal representation, so the mean of 1.0 and 1.01 is
exactly 1.005 regardless of summation order. No decimal type covers the full range of doubles, so
a reading is encoded as an exponent band (ten orders of magnitude) and an integer number of that
band's units. Units are summed per band, and the few partial sums are then combined with
arbitrary-precision arithmetic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band 0 covers readings from 0.01 to 1e8, in units of 1e-19.
_BAND_DIGITS = 10
_UNIT_PLACES = 19
_BASE = 10**_BAND_DIGITS
# A sum of units has at most 38 digits, so it can carry into this many higher bands.
_CARRY_BANDS = 4
_SUM_UNITS_SQL = "0::decimal(38,0), (so_far, t) -> so_far + t.units"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def to_fixed_point(col_name: str) -> Column:
    """Encode a reading as a struct of `band` and `units`; `units` is null unless it is finite."""
    band = (
        f"CASE WHEN {col_name} != 0 AND abs({col_name}) < double('inf')"
        f" THEN int(floor((log10(abs({col_name})) + 2) / {_BAND_DIGITS})) ELSE 0 END"
    )
    text = f"string({col_name})"
    parsed_exponent = (
        f"if(contains({text}, 'E'), int(substring_index({text}, 'E', -1)), 0)"
    )
    exponent = f"{parsed_exponent} + {_UNIT_PLACES} - {_BAND_DIGITS} * {band}"
    units = f"try_cast(substring_index({text}, 'E', 1) || 'E' || ({exponent}) AS decimal(28,0))"
    return F.expr(f"struct({band} AS band, {units} AS units)")


def rounded_quotients(divisors: Mapping[str, str], scale: int) -> Column:
    """Sum each column of fixed-point terms and divide by its positive integer divisor.

    Quotients are rounded half away from zero to `scale` decimal places (1 to 6) and are exact for
    all finite readings. When all terms are in band 0, a fast path skips carry propagation. A
    quotient is null if it has no terms or any term has null `units`.
    """
    rounding_offset = f"{10 ** (_UNIT_PLACES - scale) // 2}BD"
    operands = ", ".join(
        f"struct({terms} AS terms, {divisor} AS divisor, {divisor}::decimal(19,0) * {rounding_offset} AS half)"
        for terms, divisor in divisors.items()
    )
    quotient = (
        f"(total + if(total < 0, -q.half, q.half)) DIV (2 * q.half) / {10**scale}D"
    )
    return F.expr(f"""transform(array({operands}), q -> CASE
        WHEN size(q.terms) = 0 OR exists(q.terms, t -> t.units IS NULL) THEN NULL
        WHEN forall(q.terms, t -> t.band = 0) THEN aggregate(q.terms, {_SUM_UNITS_SQL}, total -> {quotient})
        ELSE {_long_division_sql(scale)}
    END)""")


def _long_division_sql(scale: int) -> str:
    """Build SQL that adds the rounding offset, propagates carries, long-divides and truncates.

    It is evaluated for both the sum and its negation; a negative outcome contributes zero.
    """
    min_band = "least(array_min(q.terms.band), 0)"
    band_sums = f"""transform(
        sequence({min_band}, greatest(array_max(q.terms.band), 0) + {_CARRY_BANDS}),
        b -> sign * aggregate(filter(q.terms, t -> t.band = b), {_SUM_UNITS_SQL}) + if(b = 0, q.half, 0)
    )"""
    limb = f"pmod(up.carry + amount, {_BASE})"
    dividend = f"(down.rest * {_BASE}BD + limb)"
    digits = f"""aggregate(up.limbs, struct(0L AS rest, '' AS digits), (down, limb) -> struct(
        bigint({dividend} % q.divisor) AS rest,
        down.digits || lpad(string({dividend} DIV q.divisor), {_BAND_DIGITS}, '0') AS digits
    ), down -> left(
        down.digits, length(down.digits) + {_BAND_DIGITS} * {min_band} - {_UNIT_PLACES - scale}
    ))"""
    magnitude = f"""aggregate(
        {band_sums},
        struct(0::decimal(38,0) AS carry, CAST(array() AS array<bigint>) AS limbs),
        (up, amount) -> struct(
            CAST((up.carry + amount - {limb}) / {_BASE} AS decimal(38,0)) AS carry,
            array(bigint({limb})) || up.limbs AS limbs
        ),
        up -> if(up.carry < 0, 0D, double({digits} || 'E-{scale}'))
    )"""
    return f"aggregate(array(1, -1), 0D, (result, sign) -> result + sign * {magnitude})"
