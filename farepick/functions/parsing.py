"""SQL expressions that parse the export's time and duration strings. Malformed input never raises an error."""

from __future__ import annotations

# Fallback hour for a missing or unparseable time.
DEFAULT_HOUR = 12

# Local times look like 2024-06-15T15:40:00.
_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# Regex for each component of a [d.]HH:MM:SS duration, mapped to its minutes per unit.
_DURATION_PATTERN_MINUTES = {
    r"^(\d+)\.": 1440,
    r"^(?:\d+\.)?(\d+):": 60,
    r":(\d+):": 1,
}


def hour_of_week(text: str) -> str:
    """Parse a time string into hours since Monday 00:00, or null if the format or the time is invalid.

    Hour and weekday can then be derived arithmetically, whereas a timestamp needs a calendar conversion for each.
    """
    hours = (
        f"weekday(try_cast({text} AS DATE)) * 24 + CAST(substr({text}, 12, 2) AS INT)"
    )
    return f"IF({text} RLIKE r'{_TIME_PATTERN}', {hours}, NULL)"


def hour_of_day(week_hour: str) -> str:
    """Return the hour of day for an ``hour_of_week`` value, defaulting to noon if it is null."""
    return f"coalesce({week_hour} % 24, {DEFAULT_HOUR})"


def day_of_week(week_hour: str) -> str:
    """Return the ISO weekday (Monday 1 to Sunday 7) for an ``hour_of_week`` value, or 0 if it is null."""
    return f"coalesce(CAST({week_hour} div 24 AS INT) + 1, 0)"


def minutes_of(text: str) -> str:
    """Parse a duration string into whole minutes. Missing components count as 0, and overflow returns 0."""
    total = "0L"
    for pattern, minutes_per_unit in _DURATION_PATTERN_MINUTES.items():
        # Prepend a zero so a missing component still casts; a failed cast costs an exception per row.
        component = (
            f"try_cast(concat('0', regexp_extract({text}, r'{pattern}', 1)) AS BIGINT)"
        )
        total = f"try_add({total}, try_multiply({component}, {minutes_per_unit}L))"
    # Fast path: nearly all durations are plain HH:MM:SS and need only one regex match.
    hms_minutes = (
        f"CAST(substr({text}, 1, 2) AS INT) * 60L + CAST(substr({text}, 4, 2) AS INT)"
    )
    is_hms = rf"{text} RLIKE r'^\d\d:\d\d:'"
    return f"CASE WHEN {text} IS NULL THEN 0L WHEN {is_hms} THEN {hms_minutes} ELSE coalesce({total}, 0L) END"


def round_hour(hour: str, step: int) -> str:
    """Round an hour to a multiple of ``step`` using half-even rounding, wrapping 24 to 0."""
    rounded = f"CAST(rint({hour} / {step}) AS INT) * {step}"
    return f"IF({rounded} = 24, 0, {rounded})"
