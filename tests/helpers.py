"""Small helpers for building inputs and comparing results in tests."""

from __future__ import annotations

import datetime as dt

import duckdb

from martcraft import schemas


def raw_orders(spark, rows, loaded_at=dt.datetime(2025, 1, 6, 3, 0, 0)):
    """Raw order rows from 9-tuples of text (loaded_at added when missing)."""
    full = [r if len(r) == 10 else (*r, loaded_at) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_ORDERS)


def raw_customers(spark, rows, extract_date=dt.date(2025, 1, 1)):
    full = [r if len(r) == 8 else (*r, extract_date) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_CUSTOMERS)


def raw_products(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_PRODUCTS)


def duck_tables(folder):
    con = duckdb.connect()
    for t in ("raw_orders", "raw_customers", "raw_products", "raw_catalog_extracts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalised(rows):
    """Rows as sorted tuples of comparable values (floats rounded to 1e-9)."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    return normalised([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    rows = con.execute(sql).fetchall()
    return normalised(rows)
