"""Transform deliveries of the zone lookup table into the zone dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kerbside.functions.sql import to_aliased_columns
from kerbside.functions.text import file_name
from kerbside.layers.codes import UNKNOWN, is_valid_zone_id
from kerbside.operators.dedupe import keep_greatest
from kerbside.operators.joins import join_on
from kerbside.schemas import DIM_ZONE

LABEL_COLUMNS = ("borough", "zone_name", "service_zone")


def get_earliest_deliveries(zones_df: DataFrame) -> DataFrame:
    """Return each zone id's rows from its earliest delivery, with the file name as lineage.

    A delivery is the set of rows with the same ``ingestion_time``; null times sort first.
    """
    # Wrap in a struct so that min() treats null as the lowest value instead of ignoring it.
    earliest_df = zones_df.groupBy("location_id").agg(
        *to_aliased_columns(ingestion_time="min(struct(ingestion_time)).ingestion_time")
    )
    return join_on(
        zones_df, earliest_df, ["location_id", "ingestion_time"], "left_semi"
    ).selectExpr(
        *DIM_ZONE, "ingestion_time", f"{file_name('source_file')} AS source_file"
    )


def clean_zones(bronze_df: DataFrame) -> DataFrame:
    """Return the latest row for each zone, with its labels trimmed."""
    latest_df = keep_greatest(
        bronze_df.filter("location_id IS NOT NULL"),
        key=["location_id"],
        precedence=["ingestion_time", *LABEL_COLUMNS, "source_file"],
    )
    trimmed_labels = (f"trim({label}) AS {label}" for label in LABEL_COLUMNS)
    return latest_df.selectExpr(
        "location_id", *trimmed_labels, "source_file", "ingestion_time"
    )


def build_zone_dimension(silver_df: DataFrame) -> DataFrame:
    """Build the dimension, normalizing unknown boroughs and service zones. Nulls are preserved."""

    def normalize_unknown(label: str) -> str:
        return f"IF({label} IN ('', 'N/A'), '{UNKNOWN}', {label}) AS {label}"

    return silver_df.selectExpr(
        "location_id",
        normalize_unknown("borough"),
        "zone_name",
        normalize_unknown("service_zone"),
    )


def with_borough(
    df: DataFrame, dim_zone_df: DataFrame, zone_col: str, output_col: str
) -> DataFrame:
    """Add the borough of ``zone_col`` as ``output_col``, or ``Unknown`` if invalid or missing."""
    # Ids are unique in the dimension, so the range filter bounds the broadcast size.
    boroughs_df = dim_zone_df.filter(is_valid_zone_id("location_id")).select(
        *to_aliased_columns(_zone="location_id", _borough="borough")
    )
    return df.join(
        broadcast(boroughs_df), expr(f"{zone_col} = _zone"), "left"
    ).selectExpr(
        "* EXCEPT (_zone, _borough)", f"coalesce(_borough, '{UNKNOWN}') AS {output_col}"
    )
