"""Warehouse tables derived directly from the inputs, for queries that need not materialize them."""

from functools import cached_property

from pyspark.sql import DataFrame

from kerbside.layers.fact import build_base_facts
from kerbside.layers.trips import apply_repairs, get_valid_versions
from kerbside.layers.weather import observations
from kerbside.layers.zones import clean_zones, build_zone_dimension
from kerbside.operators.dedupe import resolve_table_repeats
from kerbside.sources.inputs import Inputs


class DerivedInputs(Inputs):
    """Input sources extended with derived silver and gold views."""

    @cached_property
    def facts(self) -> DataFrame:
        """Valid trips with fact table column names, excluding their issue lists.

        Duplicate trips are identified eagerly, and only those rows are sorted for deduplication.
        """
        return build_base_facts(
            apply_repairs(get_valid_versions(self.trips, choose=resolve_table_repeats))
        )

    @cached_property
    def typed_weather(self) -> DataFrame:
        """The weather station's successfully parsed observations."""
        return observations(self.weather)

    @cached_property
    def dim_zone(self) -> DataFrame:
        """The zone dimension."""
        return build_zone_dimension(clean_zones(self.zones))
