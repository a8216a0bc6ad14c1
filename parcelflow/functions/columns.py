"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# Leading or trailing runs of white space; the same text works in Java and RE2.
EDGE_WHITE_SPACE_PATTERN = (
    "^" + UNICODE_WHITE_SPACE_CLASS + "+|" + UNICODE_WHITE_SPACE_CLASS + r"+\z"
)

MICROS_PER_SECOND = 1_000_000.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start="dispatch_time", end="delivered_time") -> Column:
    """Fractional minutes from ``start`` to ``end``: exact microseconds, then
    seconds, then minutes. Null when either end is null."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return micros / F.lit(MICROS_PER_SECOND) / F.lit(60.0)


def hour_bucket(ts="dispatch_time", hours_per_bucket: int = 4) -> Column:
    """The dispatch hour integer-divided by the bucket width (0-5 for 4 h)."""
    return F.floor(F.hour(col(ts)) / F.lit(hours_per_bucket)).cast("int")


def round_half_even(x, digits: int) -> Column:
    """Scale, round half to even, scale back: the rounding users get from
    NumPy and pandas (``F.round`` rounds half up and disagrees on ties)."""
    scale = float(10 ** digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def strip_white_space(label) -> Column:
    """Remove leading and trailing Unicode white space; inner space is kept."""
    return F.regexp_replace(col(label), EDGE_WHITE_SPACE_PATTERN, "")


def day_start(ts) -> Column:
    """Midnight of the timestamp's calendar day, as a TIMESTAMP_NTZ."""
    return F.to_date(col(ts)).cast("timestamp_ntz")


EPOCH_NTZ = "1970-01-01 00:00:00"


def week_start(ts) -> Column:
    """Monday of the timestamp's week, by date arithmetic alone (no time
    zone is involved)."""
    return F.date_sub(F.to_date(col(ts)), F.weekday(col(ts)))


def ntz_as_instant(ts) -> Column:
    """A TIMESTAMP_NTZ as the zoned instant with the same wall clock in UTC,
    whatever the session time zone (watermarks need zoned timestamps)."""
    epoch = F.lit(EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col(ts)))


def instant_as_ntz(ts) -> Column:
    """Inverse of :func:`ntz_as_instant`."""
    epoch = F.lit(EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)), epoch)


def expected_window_start(ts="dispatch_time", opening_hour: int = 9) -> Column:
    """Start of the promised window: a fixed hour on the dispatch day."""
    return F.timestamp_add("HOUR", F.lit(opening_hour), day_start(ts))


def expected_window_end(ts="dispatch_time", hours_after: int = 2) -> Column:
    """End of the promised window: midnight plus (dispatch hour + 2) hours."""
    return F.timestamp_add("HOUR", F.hour(col(ts)) + F.lit(hours_after), day_start(ts))


def traffic_factor(congestion="congestion", ts="dispatch_time", weekday_swing: float = 0.15) -> Column:
    """How much traffic slows a delivery: the zone's congestion times a weekday
    factor (Monday 0 .. Sunday 6, taken in radians)."""
    return col(congestion) * (F.lit(1.0) + F.lit(weekday_swing) * F.sin(F.weekday(col(ts))))


def baseline_eta_minutes(distance_km="distance_km", congestion="congestion",
                         ts="dispatch_time", speed_kmh: float = 28.0,
                         weekday_swing: float = 0.15, floor_min: float = 4.0) -> Column:
    """Deterministic travel-time rule: distance at an urban speed, scaled by
    the traffic factor, never below a floor. Null when any input is null."""
    minutes = col(distance_km) / F.lit(speed_kmh) * F.lit(60.0) * traffic_factor(congestion, ts, weekday_swing)
    return F.when(minutes.isNotNull(), F.greatest(F.lit(floor_min), minutes))


def minutes_later(ts, minutes) -> Column:
    """``ts`` plus fractional ``minutes``, to the nearest microsecond."""
    return F.timestamp_add("MICROSECOND", F.round(col(minutes) * F.lit(60 * MICROS_PER_SECOND)).cast("long"), col(ts))


def rate_card_cost(distance_km="distance_km", weight_kg="package_weight_kg",
                   base: float = 45.0, per_km: float = 3.2, per_kg: float = 1.8,
                   floor_cost: float = 15.0) -> Column:
    """Rate-card cost from distance and weight with a minimum charge. The
    floor never replaces an unknown input: null in, null out."""
    raw = F.lit(base) + F.lit(per_km) * col(distance_km) + F.lit(per_kg) * col(weight_kg)
    return F.when(raw.isNotNull(), F.greatest(F.lit(floor_cost), raw))


def outcome_from_flag(flag="first_attempt_success", delivered: str = "DELIVERED",
                      redelivery: str = "REDELIVERY_REQUIRED") -> Column:
    """Outcome text implied by the first-attempt flag (null flag, null text)."""
    return F.when(col(flag), F.lit(delivered)).when(~col(flag), F.lit(redelivery))


def padded_id(prefix: str, number, width: int) -> Column:
    """``prefix`` plus the number zero-padded to ``width`` digits; longer
    numbers are kept whole, never truncated. Null in, null out."""
    n = col(number).cast("long")
    return F.when(n.isNotNull(), F.format_string(f"{prefix}%0{width}d", n))


def as_double(flag) -> Column:
    """A boolean as 1.0 / 0.0 (null stays null), for rates and means."""
    return col(flag).cast("double")
