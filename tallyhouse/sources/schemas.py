"""Schemas of the input tables and of the tables that the jobs maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)
RATE = DecimalType(5, 2)
BONUS = DecimalType(20, 4)


def _build_schema(*required: str, **columns: DataType) -> StructType:
    """Build a schema in which only the ``required`` columns are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


INPUT_SCHEMAS = {
    "customers": _build_schema(
        "customer_id",
        "created_at",
        customer_id=ID,
        email=TEXT,
        total_spent=TOTAL,
        loyalty_tier=TEXT,
        created_at=TIME,
    ),
    "staff": _build_schema("staff_id", staff_id=ID, staff_name=TEXT),
    "categories": _build_schema("category_id", category_id=ID, category_name=TEXT),
    "products": _build_schema(
        "product_id",
        product_id=ID,
        product_name=TEXT,
        brand_id=ID,
        category_id=ID,
        list_price=PRICE,
    ),
    "stocks": _build_schema(
        "store_id", "product_id", store_id=ID, product_id=ID, quantity=INT
    ),
    "sales_orders": _build_schema(
        "order_id",
        "created_at",
        order_id=ID,
        customer_id=ID,
        store_id=ID,
        staff_id=ID,
        order_date=DATE,
        order_status=TEXT,
        created_at=TIME,
    ),
    "order_items": _build_schema(
        "order_id",
        order_id=ID,
        product_id=ID,
        store_id=ID,
        quantity=INT,
        unit_price=PRICE,
    ),
    "order_requests": _build_schema(
        "request_id",
        "requested_at",
        request_id=ID,
        customer_id=ID,
        product_id=ID,
        quantity=INT,
        store_id=ID,
        requested_at=TIME,
    ),
    "restock_requests": _build_schema(
        "request_id",
        "requested_at",
        request_id=ID,
        store_id=ID,
        product_id=ID,
        restock_qty=INT,
        requested_at=TIME,
    ),
    "discontinue_requests": _build_schema(
        "request_id",
        "requested_at",
        request_id=ID,
        product_id=ID,
        replacement_id=ID,
        requested_at=TIME,
    ),
    "product_updates": _build_schema(
        "update_id",
        "product_id",
        "changed_at",
        update_id=ID,
        product_id=ID,
        updated_columns=ArrayType(TEXT),
        old_name=TEXT,
        new_name=TEXT,
        old_price=PRICE,
        new_price=PRICE,
        changed_at=TIME,
        changed_by=TEXT,
    ),
    "product_searches": _build_schema(
        "search_id",
        search_id=ID,
        name_text=TEXT,
        category_id=ID,
        min_price=PRICE,
        max_price=PRICE,
        sort_text=TEXT,
    ),
}

# Stored table schemas: the inputs, plus logs and running aggregates that start empty.
WAREHOUSE_SCHEMAS = {
    **INPUT_SCHEMAS,
    # Summed stock movements can overflow 32 bits, so quantity is wider than in the input schema.
    "stocks": _build_schema(
        "store_id", "product_id", store_id=ID, product_id=ID, quantity=COUNT
    ),
    "customer_log": _build_schema(
        "log_id", log_id=ID, customer_id=ID, action=TEXT, log_date=TIME
    ),
    "price_history": _build_schema(
        "history_id",
        history_id=ID,
        update_id=ID,
        product_id=ID,
        old_price=PRICE,
        new_price=PRICE,
        change_date=TIME,
        changed_by=TEXT,
    ),
    "order_audit": _build_schema(
        "audit_id",
        audit_id=ID,
        order_id=ID,
        customer_id=ID,
        store_id=ID,
        staff_id=ID,
        order_date=DATE,
        audit_timestamp=TIME,
    ),
    "order_results": _build_schema(
        "request_id",
        request_id=ID,
        customer_id=ID,
        product_id=ID,
        quantity=INT,
        store_id=ID,
        order_id=ID,
        order_date=DATE,
        unit_price=PRICE,
        message=TEXT,
    ),
    "order_rejects": StructType(
        [*INPUT_SCHEMAS["order_requests"], StructField("message", TEXT)]
    ),
    "restock_log": INPUT_SCHEMAS["restock_requests"],
    "restock_rejects": StructType(
        [*INPUT_SCHEMAS["restock_requests"], StructField("reason", TEXT)]
    ),
    "restock_results": _build_schema(
        "request_id",
        request_id=ID,
        store_id=ID,
        product_id=ID,
        old_qty=COUNT,
        new_qty=COUNT,
        status=TEXT,
    ),
    "discontinue_results": _build_schema(
        "request_id", request_id=ID, product_id=ID, line_count=COUNT, message=TEXT
    ),
    "replacement_results": _build_schema(
        "request_id",
        request_id=ID,
        product_id=ID,
        replacement_id=ID,
        lines_moved=COUNT,
        stock_rows_deleted=COUNT,
        message=TEXT,
    ),
    "sequence_results": _build_schema(
        "request_id",
        request_id=ID,
        product_id=ID,
        replacement_id=ID,
        line_count=COUNT,
        message=TEXT,
    ),
    "retired_products": _build_schema("product_id", product_id=ID),
    "product_versions": _build_schema(
        "product_id",
        product_id=ID,
        new_name=_build_schema(changed_at=TIME, update_id=ID, value=TEXT),
        new_price=_build_schema(changed_at=TIME, update_id=ID, value=PRICE),
    ),
    "live_runs": _build_schema("run", run=INT),
    "request_runs": _build_schema("request_id", request_id=ID, run=INT),
    "booked_sales": _build_schema("request_id", request_id=ID),
    "stock_history": _build_schema(
        "run",
        run=INT,
        store_id=ID,
        product_id=ID,
        opening=COUNT,
        delivered=COUNT,
        sold=COUNT,
        topped_up=COUNT,
        closing=COUNT,
    ),
    # Order lines have no ID, so progress is tracked by source file.
    "files_loaded": _build_schema("file", file=TEXT),
    "files_sold": _build_schema("file", file=TEXT),
    "summarised_orders": _build_schema(
        "order_id", order_id=ID, order_total=TOTAL, priced_lines=COUNT
    ),
    "tracked_customers": _build_schema("customer_id", customer_id=ID),
    "yearly_summary": _build_schema(
        "customer_id",
        customer_id=ID,
        year=INT,
        total_orders=COUNT,
        total_spent=TOTAL,
        priced_lines=COUNT,
        last_batch=INT,
    ),
    "hourly_demand": _build_schema(
        "hour_start",
        store_id=ID,
        hour_start=TIME,
        request_count=COUNT,
        units=COUNT,
        list_value=TOTAL,
    ),
    "counted_requests": _build_schema("request_id", request_id=ID),
    "staff_bonuses": _build_schema(
        "staff_id",
        "quarter_start",
        staff_id=ID,
        quarter_start=DATE,
        total_sales=TOTAL,
        bonus=BONUS,
    ),
    "order_sellers": _build_schema(
        "order_id", order_id=ID, staff_id=ID, order_date=DATE
    ),
    "early_amounts": _build_schema("order_id", order_id=ID, amount=TOTAL),
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.selectExpr([_cast_expr(f"`{field.name}`", field) for field in schema])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT {', '.join(_cast_expr('NULL', field) for field in schema)} WHERE false"
    )


def _cast_expr(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
