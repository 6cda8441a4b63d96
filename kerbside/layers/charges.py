"""Vendor rules for the charges in a trip's total and for null dispatch fields."""

from collections.abc import Sequence

from kerbside.functions.numbers import to_cents

# Vendor 1's total is the sum of the base charges; vendor 2's also includes the surcharges.
BASE_CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")
ALL_CHARGES = (
    *BASE_CHARGES,
    "improvement_surcharge",
    "congestion_surcharge",
    "cbd_congestion_fee",
)

# The dispatch system populates these together, so a record has either all or none of them.
DISPATCH_FIELDS = (
    "passenger_count",
    "ratecode_id",
    "payment_type",
    "trip_type",
    "store_and_fwd_flag",
    "congestion_surcharge",
)
DISPATCH_ALL_PRESENT = " AND ".join(f"{name} IS NOT NULL" for name in DISPATCH_FIELDS)
DISPATCH_ALL_NULL = " AND ".join(f"{name} IS NULL" for name in DISPATCH_FIELDS)
DISPATCH_PARTIALLY_NULL = f"NOT ({DISPATCH_ALL_PRESENT}) AND NOT ({DISPATCH_ALL_NULL})"


def charges_match_total(
    charge_cols: Sequence[str], total_col: str = "total_amount"
) -> str:
    """Return a predicate checking that the charges (nulls as 0) sum to the total within a cent."""
    sum_cents = " + ".join(f"coalesce({to_cents(name)}, 0)" for name in charge_cols)
    return f"(abs({sum_cents} - {to_cents(total_col)}) <= 1)"
