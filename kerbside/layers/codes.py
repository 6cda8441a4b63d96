"""Allowed values and label lookups for coded fields."""

from pyspark.sql import DataFrame

from kerbside.functions.sql import literal
from kerbside.operators.joins import dimension_join

# Codes defined by the trip record format.
VENDORS = (1, 2, 6)
RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)
TRIP_TYPES = (1, 2)
STORE_AND_FORWARD_FLAGS = ("Y", "N")
METERED_RATE = 1
CASH = 2

# Two vendors use meters. The third is app-based and sends a nominal fare and no dispatch fields.
METER_VENDORS = (1, 2)
APP_VENDOR = 6

# Zone ids start at 1. The last two represent unknown locations, and three zones are airports.
ZONE_COUNT = 265
UNKNOWN_ZONES = (264, 265)
AIRPORT_ZONES = (1, 132, 138)

UNKNOWN = "Unknown"


def is_valid_zone_id(location_id: str) -> str:
    """Return a predicate checking that a zone id is in range; null if the id is null."""
    return f"({location_id} BETWEEN 1 AND {ZONE_COUNT})"


def get_code_lookup(labels_df: DataFrame, code_set: str) -> DataFrame:
    """Return the ``code`` and ``label`` columns for one code set."""
    return labels_df.filter(f"code_set = {literal(code_set)}").select("code", "label")


def decode(
    df: DataFrame, labels_df: DataFrame, code_set: str, code_col: str, label_col: str
) -> DataFrame:
    """Add ``label_col`` by looking up ``code_col`` in the code set, defaulting to ``Unknown``."""
    lookup_df = (
        get_code_lookup(labels_df, code_set)
        .filter("code IS NOT NULL")
        .toDF("_code", "_label")
    )
    keyed_df = df.selectExpr("*", f"{code_col} AS _code")
    return dimension_join(keyed_df, lookup_df, ["_code"], "left").selectExpr(
        "* EXCEPT (_code, _label)", f"coalesce(_label, '{UNKNOWN}') AS {label_col}"
    )
