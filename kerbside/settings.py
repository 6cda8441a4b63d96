"""Configuration that varies by city or load period."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Parameters of the cleaning rules. No result depends on the session's time zone or clock.

    Attributes:
        time_zone: Time zone of the local timestamps recorded by the meters.
        first_year: Pickups before this year predate the service and are quarantined.
        run_year: Pickups after this year are future-dated and are quarantined.
        weather_from: Start of the UTC date range of weather data kept in silver (inclusive).
        weather_until: End of that UTC date range (exclusive).
        max_calendar_days: Maximum days in the date dimension; more indicates a corrupt date.
    """

    time_zone: str = "America/New_York"
    first_year: int = 2009
    run_year: int = 2026
    weather_from: date = date(2026, 3, 1)
    weather_until: date = date(2026, 6, 1)
    max_calendar_days: int = 18_262


DEFAULTS = Settings()
