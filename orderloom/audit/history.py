"""SCD Type 2 history of customer names and locations, which the dimension itself overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.ordered import with_preceding
from orderloom.plans.upserts import CALL_REJECTION_REASON
from orderloom.schema import CORE_CUSTOMER, UPSERT_CALLS, Field, Table
from orderloom.warehouse.store import Warehouse, open_trial

CUSTOMER_HISTORY = Table(
    "customer_history",
    "core",
    (
        Field("customer_code", "string"),
        Field("version_no", "int"),
        Field("customer_name", "string"),
        Field("city", "string"),
        Field("country", "string"),
        Field("valid_from", "timestamp"),
        Field("valid_to", "timestamp"),
    ),
)


def build_customer_versions(customers: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per customer version, built from the dimension and later upsert calls.

    A call that changes nothing adds no version.
    """
    initial = customers.selectExpr(
        "customer_code", "struct(customer_name, city, country) AS state"
    )
    updates = calls.where(
        f"entity = 'customer' AND {CALL_REJECTION_REASON} IS NULL"
    ).selectExpr(
        "entity_code AS customer_code",
        "struct(entity_name AS customer_name, city, country) AS state",
        "called_at AS valid_from",
        "call_id",
    )
    states = initial.unionByName(updates.distinct(), allowMissingColumns=True)
    window_keys = (["customer_code"], ["valid_from", "call_id"])
    with_previous = with_preceding(
        states, *window_keys, maxima={"previous": "struct(valid_from, call_id, state)"}
    )
    changes = with_previous.where("NOT state <=> previous.state").drop("previous")
    versions = with_preceding(changes, *window_keys, sums={"earlier": "1"})
    end_times = versions.selectExpr(
        "customer_code", "earlier - 1 AS earlier", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["customer_code", "earlier"], "left").selectExpr(
        "customer_code",
        "earlier + 1 AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
    )


def store_customer_history(
    warehouse: Warehouse, customers: DataFrame, calls: DataFrame
) -> None:
    """Rebuild ``CUSTOMER_HISTORY`` from a customer snapshot taken before the upsert calls."""
    warehouse.replace(CUSTOMER_HISTORY, build_customer_versions(customers, calls))


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild and store all customer versions with their validity intervals."""
    warehouse = open_trial(spark, location)
    store_customer_history(
        warehouse, *map(warehouse.source.read, (CORE_CUSTOMER, UPSERT_CALLS))
    )
    return warehouse.read(CUSTOMER_HISTORY)
