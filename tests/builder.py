"""Small raw-table folders built by tests: every table present, most empty."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

from bazaar.schemas import RAW_TABLES, raw_schema

D = dt.date
T = dt.datetime


def money(x):
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def write_source(spark, tables: dict[str, list[dict]]) -> str:
    """Write each raw table (rows as dicts, missing columns NULL) to a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        schema = raw_schema(name)
        rows = []
        for r in tables.get(name, []):
            row = []
            for f in schema.fields:
                v = r.get(f.name)
                if f.dataType.simpleString().startswith("decimal"):
                    v = money(v)
                row.append(v)
            rows.append(tuple(row))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def order(oid, cid, status="delivered", bought=T(2024, 1, 1, 10), delivered=None, estimate=None):
    return dict(order_id=oid, customer_id=cid, order_status=status, order_purchase_timestamp=bought,
                order_delivered_customer_date=delivered,
                order_estimated_delivery_date=estimate or T(bought.year, bought.month, bought.day) + dt.timedelta(days=10))


def line(oid, n, pid, price, freight=0, sid="s1"):
    return dict(order_id=oid, order_item_id=n, product_id=pid, seller_id=sid, price=price, freight_value=freight,
                shipping_limit_date=T(2024, 1, 2))


def customer(cid, uid=None, city="city", state="ST"):
    return dict(customer_id=cid, customer_unique_id=uid or cid, customer_zip_code_prefix="01001",
                customer_city=city, customer_state=state)


def product(pid, category="cat"):
    return dict(product_id=pid, product_category_name=category, product_weight_g=100)
