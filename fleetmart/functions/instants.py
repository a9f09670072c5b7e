"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Matches an ISO 8601 calendar date and time, with optional separators and an optional UTC offset.
_ISO_TIME = r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def timestamp_literal(timestamp: datetime) -> str:
    """Convert a timezone-aware datetime to an SQL timestamp expression."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone, so it names no instant")
    return f"timestamp_micros({to_micros(timestamp - EPOCH)}L)"


def add_duration(timestamp: str, duration: timedelta) -> str:
    """Add an exact duration to `timestamp`, regardless of daylight saving transitions."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)}L)"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed whole seconds from `start` to `end`, rounded towards negative infinity."""
    return f"unix_seconds(timestamp_micros({micros_between(start, end)}))"


def exceeds_duration(start: str, end: str, duration: timedelta) -> str:
    """Check whether the time from `start` to `end` is strictly greater than `duration`."""
    return f"({micros_between(start, end)} > {to_micros(duration)}L)"


def period_number(timestamp: str, period: timedelta) -> str:
    """Return the index of the period containing `timestamp`, counted from the epoch."""
    return f"(unix_micros({period_start(timestamp, period)}) div {to_micros(period)}L)"


def period_start(timestamp: str, period: timedelta) -> str:
    """Return the last period boundary at or before `timestamp`."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(period)}L))"


def ceil_to_period(timestamp: str, period: timedelta) -> str:
    """Return the first period boundary at or after `timestamp`."""
    return f"timestamp_micros(unix_micros({timestamp}) + pmod(-unix_micros({timestamp}), {to_micros(period)}L))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of `timestamp`."""
    return f"date_from_unix_date(int({period_number(timestamp, DAY)}))"


def utc_hour(timestamp: str) -> str:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return f"int(pmod(unix_seconds({timestamp}), 86400) div 3600)"


def utc_midnight(date: str) -> str:
    """Return the timestamp at the start of `date` in UTC."""
    return f"timestamp_seconds(unix_date({date}) * 86400L)"


def to_local_time(timestamp: str, time_zone: str = "UTC") -> str:
    """Convert `timestamp` to local time in `time_zone`, as a TIMESTAMP_NTZ."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return (
        utc_ntz
        if time_zone == "UTC"
        else f"convert_timezone('UTC', '{time_zone}', {utc_ntz})"
    )


def format_iso(timestamp: str) -> str:
    """Format `timestamp` as ISO 8601 in UTC. `date_format` would shift times in the session time zone's DST gap."""
    fraction = f"lpad(string(pmod(unix_micros({timestamp}), 1000000)), 6, '0')"
    return f"concat(replace(left(string({to_local_time(timestamp)}), 19), ' ', 'T'), '.', {fraction}, '+00:00')"


def parse_iso(value: str) -> str:
    """Parse an ISO 8601 string into a timestamp, or null if invalid. Defaults to UTC when there is no offset.

    The regex is checked first because a plain cast also accepts a bare year or time of day. The value is then
    normalized because the cast requires the extended format, with minutes, seconds and offset filled in.
    """
    extended = f"regexp_replace({value}, r'{_ISO_TIME}', '$1-$2-$3T$4:$5:$6.$7$8')"
    normalized = rf"regexp_replace(regexp_replace({extended}, r'(?<=[:.])(?!\d)', '00'), r'\.\d+$', '$0Z')"
    return (
        f"try_cast(if({value} RLIKE r'{_ISO_TIME}', {normalized}, NULL) AS TIMESTAMP)"
    )
