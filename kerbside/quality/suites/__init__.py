"""Data quality check suites by layer."""

from kerbside.quality.suite import Suite
from kerbside.quality.suites import bronze_trips, weather, zones

BRONZE = Suite(
    "bronze",
    (*bronze_trips.CHECK_GROUPS, *zones.BRONZE_PROBES, *weather.BRONZE_CHECK_GROUPS),
)
SILVER = Suite(
    "silver",
    (*zones.SILVER_PROBES, *weather.SILVER_CHECK_GROUPS),
    limits=("quarantine_rate_within_limit",),
)

SUITES = {
    suite.layer: suite
    for suite in (
        BRONZE,
        SILVER,
    )
}
