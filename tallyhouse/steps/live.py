"""A live warehouse run: load new customers and products, apply product updates, place orders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import period_number
from tallyhouse.operators import keys
from tallyhouse.sources.inputs import InputTables
from tallyhouse.sources.scratch import pin, stage_as_parquet
from tallyhouse.sources.warehouse import Append, Warehouse, Write
from tallyhouse.steps import intake, procedures

SOURCE_TABLES = ("customers", "products", "product_updates", "order_requests")


class RunInput(NamedTuple):
    """The input rows for one run, which may include redelivered rows."""

    customers: DataFrame
    products: DataFrame
    updates: DataFrame
    requests: DataFrame


def run(warehouse: Warehouse, run_number: int, run_input: RunInput) -> None:
    """Execute a run in three stages, each published atomically with its log rows.

    Every stage skips rows it has already processed, so an interrupted run can safely restart from
    the beginning, as it does if the inputs have changed. ``live_runs`` lists the completed runs.

    Each stage reads its rows several times, so it checkpoints them first. The source tables behind
    ``run_input``, which may be far larger, are then scanned once per run, and the product catalog
    once per stage.
    """

    def load_customers_and_products() -> list[Write]:
        products_write = Append(
            "products", intake.new_products(warehouse, pin(run_input.products))
        )
        return [
            *intake.load_customers(warehouse, pin(run_input.customers)),
            products_write,
        ]

    def update_products() -> list[Write]:
        updates_df = pin(run_input.updates)
        affected_products_df = pin(
            keys.filter_by_keys(
                warehouse["products"], updates_df, procedures.PRODUCT_KEY
            )
        )
        return procedures.update_products(warehouse, updates_df, affected_products_df)

    def place_orders() -> list[Write]:
        validated_df = pin(
            procedures.validate_new_orders(warehouse, pin(run_input.requests))
        )
        return [
            *procedures.place_orders(warehouse, validated_df, audit=True),
            Append("request_runs", validated_df.withColumn("run", lit(run_number))),
            Append(
                "live_runs",
                warehouse.spark.range(run_number, run_number + 1, 1, 1).toDF("run"),
            ),
        ]

    stages = [load_customers_and_products, update_products, place_orders]
    warehouse.run(
        "live_run", stages, run_number, warehouse.inputs.fingerprint(*SOURCE_TABLES)
    )


def split_backlog_into_runs(
    inputs: InputTables, run_starts: Sequence[date]
) -> Callable[[int, int], RunInput]:
    """Split a backlog into runs and return a function that selects an inclusive range of runs.

    Requests and updates are assigned by timestamp. A customer or product is assigned to the first
    run that references it, or to run 1 if none does.
    """
    updates_df = inputs["product_updates"].withColumn(
        "run", period_number("changed_at", run_starts)
    )
    requests_df = inputs["order_requests"].withColumn(
        "run", period_number("requested_at", run_starts)
    )

    def assign_first_run(
        table: str, join_key: str, references_df: DataFrame
    ) -> DataFrame:
        first_run_df = references_df.groupBy(join_key).agg(F.min("run").alias("run"))
        return stage_as_parquet(
            inputs[table].join(first_run_df, join_key, "left").fillna(1, ["run"])
        )

    backlog = RunInput(
        assign_first_run("customers", "customer_id", requests_df),
        assign_first_run(
            "products", "product_id", keys.union_by_name(requests_df, updates_df)
        ),
        updates_df,
        requests_df,
    )

    def select_runs(first_run: int, last_run: int) -> RunInput:
        is_in_range = col("run").between(first_run, last_run)
        return RunInput(*(df.filter(is_in_range).drop("run") for df in backlog))

    return select_runs
