"""Schemas of the raw inputs. Source dates arrive as strings and are not parsed here."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa

SHOP_TABLES = {
    "shop_customers": {
        "customer_id": "bigint",
        "name": "string",
        "email": "string",
        "signup_date": "string",
        "city": "string",
        "country": "string",
        "age": "int",
        "gender": "string",
    },
    "products": {
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "subcategory": "string",
        "unit_price": "double",
        "cost": "double",
    },
    "shop_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "string",
        "status": "string",
        "payment_method": "string",
    },
    "order_items": {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "discount": "double",
    },
    "reviews": {
        "review_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "rating": "int",
        "review_date": "string",
        "review_text": "string",
    },
    "web_sessions": {
        "session_id": "bigint",
        "customer_id": "bigint",
        "session_date": "string",
        "device": "string",
        "duration_minutes": "double",
        "pages_viewed": "int",
    },
}

# Source database names of the shop tables, where they differ.
DATABASE_NAMES = {"shop_customers": "customers", "shop_orders": "orders"}

EXPORT_SCHEMAS = {
    "legacy_customers": {
        "row_id": "bigint",
        "customer_name": "string",
        "email_addr": "string",
        "signup_dt": "string",
        "home_city": "string",
        "marketing_segment": "string",
    },
    "supplier_catalog": {
        "sku": "bigint",
        "item_name": "string",
        "dept": "string",
        "list_price_usd": "double",
        "supplier_cost": "double",
        "in_stock_units": "int",
    },
}

INBOX_SCHEMAS = {
    "inbox_lines": {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "delivered_on": "date",
        "line_no": "int",
        "line_text": "string",
    },
}

RAW_SOURCES = {**SHOP_TABLES, **EXPORT_SCHEMAS}
SCHEMAS = {**RAW_SOURCES, **INBOX_SCHEMAS}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def to_arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    """Convert a column-to-type mapping to an Arrow schema."""
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
