"""Ratios and means with exact, deterministic rounding.

A floating-point sum depends on the order of its terms, so a mean at a rounding midpoint could round
differently between runs. Integer arithmetic avoids this.
"""

RATE_DECIMALS = 4

# Below this magnitude, the integer formula cannot overflow 64 bits at up to four decimal places.
_SAFE_MAGNITUDE = 10**14


def rounded_ratio(numerator: str, denominator: str, places: int = RATE_DECIMALS) -> str:
    """Divide two integers and return a double, rounding half away from zero.

    The result is null unless the denominator is positive.
    """
    if not 0 <= places <= RATE_DECIMALS:
        raise ValueError(f"places must lie from 0 to {RATE_DECIMALS}, not {places}")
    dividend = f"bigint({numerator})"
    divisor = f"bigint({denominator})"
    scale = 10**places
    return f"""CASE
        WHEN {divisor} <= 0 THEN NULL
        WHEN {dividend} > -{_SAFE_MAGNITUDE} AND {dividend} < {_SAFE_MAGNITUDE} AND {divisor} < {_SAFE_MAGNITUDE}
            THEN (({2 * scale} * {dividend} + if({dividend} < 0, -{divisor}, {divisor})) div (2 * {divisor})) / {scale}D
        ELSE double(round(CAST({dividend} AS DECIMAL(19)) / CAST({divisor} AS DECIMAL(19)), {places}))
    END"""


def to_basis_points(rate: str) -> str:
    """Convert a four-decimal rate to integer basis points, which can be summed exactly."""
    return f"try_cast(rint({rate} * {10**RATE_DECIMALS}) AS BIGINT)"


def mean_rate(total_basis_points: str, count: str) -> str:
    """Compute the four-decimal mean of `count` rates from the sum of their `to_basis_points` values."""
    return (
        f"{rounded_ratio(total_basis_points, count, places=0)} / {10**RATE_DECIMALS}D"
    )
