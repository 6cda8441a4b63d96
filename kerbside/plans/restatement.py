"""Reprocess corrected trip files through the bronze, silver and fact tables."""

from pyspark.sql import DataFrame

from kerbside.errors import TableError
from kerbside.plans import bronze, gold, silver
from kerbside.plans.run import Run
from kerbside.quality.suite import Tables
from kerbside.quality.suites import GOLD, SILVER
from kerbside.sources.warehouse import Warehouse

_RECONCILIATION_SUITES = (
    SILVER.only(silver_trips=["rows_reconcile_with_bronze"]),
    GOLD.only(fact_trips=["rows_reconcile_with_silver"]),
)


def restate(
    warehouse: Warehouse, landing_df: DataFrame, labels_df: DataFrame, run: Run
) -> None:
    """Replace loaded files by name, and update silver and the facts to match a full rebuild.

    A fare may decrease, a duplicate from another file may take precedence, and a trip that is no
    longer in any file is deleted. Remaining facts keep their ``created_at``. Raises ``TableError``
    if the layers do not reconcile afterwards.
    """
    bronze.reload_trip_files(warehouse, landing_df)
    silver.catch_up_trips(warehouse, run)
    gold.catch_up_facts(warehouse, labels_df, run)

    tables = Tables(lambda name: warehouse[name].read(), run.settings)
    silver_results_df, gold_results_df = (
        suite.run(tables) for suite in _RECONCILIATION_SUITES
    )
    if (
        failures := silver_results_df.union(gold_results_df)
        .filter("status != 'PASS'")
        .collect()
    ):
        raise TableError(
            f"failed after the restatement: {', '.join(r.check_name for r in failures)}"
        )
