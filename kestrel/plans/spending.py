"""Customer spending from exported files: orders as CSV, customers as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import shared_dir
from kestrel.sources.files import scan_delimited, scan_json

ORDER_SCHEMA = ("o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp, "
                "o_orderpriority string")
CUSTOMER_SCHEMA = "c_custkey long, c_name string"


def customer_spending(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, their total and the latest day for every customer, also those without orders.

    Orders are added up by customer before the join, so a customer with very many orders is one row in it.
    """
    spent = orders.where("o_custkey is not null").groupBy(F.col("o_custkey").alias("custkey")).agg(
        F.count("*").alias("orders"), F.sum("o_totalprice").alias("total"), F.max("o_orderdate").cast("date").alias("last_order"))
    named = customers.select(F.col("c_custkey").alias("custkey"), F.col("c_name").alias("name"))
    return named.join(spent, "custkey", "left").select(
        "custkey", "name", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "total", "last_order")


def unclaimed_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose customer is null or unknown."""
    return orders.join(customers.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_anti").select(orders.columns)


def customer_spending_from_files(spark: SparkSession, orders_path: str, customers_path: str) -> DataFrame:
    """Spending of each customer from files; orders without a known customer are stored apart."""
    orders = scan_delimited(spark, orders_path, ORDER_SCHEMA, header=True, multiline=True)
    customers = scan_json(spark, customers_path, CUSTOMER_SCHEMA)
    unclaimed_orders(customers, orders).write.parquet(f"{shared_dir(spark, 'customer-spending')}/unclaimed-orders")
    return customer_spending(customers, orders)


CUSTOMER_SPENDING_SQL = """
SELECT c_custkey AS custkey, any_value(c_name) AS name, count(o.o_custkey) AS orders, sum(o_totalprice) AS total,
  CAST(max(o_orderdate) AS DATE) AS last_order
FROM customer LEFT JOIN orders o ON o_custkey = c_custkey GROUP BY c_custkey"""
