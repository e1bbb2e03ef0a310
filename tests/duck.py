"""DuckDB over a folder of tables, and rows in a form that compares across engines."""

import math

import duckdb

TABLES = ["shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews", "products",
          "sellers", "geolocation", "product_category_translation", "metrics_files"]


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return str(v)[:26]
    return v


def sort_key(r):
    return tuple((x is None, str(x)) for x in r)


def rows_of(df):
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=sort_key)


def sql_rows(con, sql):
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted((tuple(normalise(x) for x in r) for r in cur.fetchall()), key=sort_key)
