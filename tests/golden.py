"""A hand-worked set of feed rows and their expected curation.

All names, e-mails and phones are made up for the test.  Ids are small
integers: transactions 1-9 (T1-T9), customers 1-6, products 1-3 and 9.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.schema import FEED_COLUMNS

CATALOGUE = [(1, "Desk Lamp", "Home", 40.0), (2, "T-Shirt", "Apparel", 10.0), (3, "USB Cable", "Electronics", 0.25)]

# source, record_no, transaction, customer, product, price, name, category,
# channel, city, date, quantity, payment, discount, status
ROWS = [
    ("retail_data1", 1, 1, 1, 1, 40.0, " desk LAMP ", "home", "Online", "pune", "03/04/2024", 2.0, "UPI", 0.1, "paid"),
    ("retail_data1", 2, 1, 1, 1, 40.0, " desk LAMP ", "home", "Online", "pune", "03/04/2024", 2.0, "UPI", 0.1, "paid"),
    ("retail_data1", 3, 2, 2, 2, None, "t-shirt", "APPAREL", "OFFLINE", "new delhi", "15/01/2024", None, "cash", None, "failed"),
    ("retail_data1", 4, 3, 3, 1, 40.0, "desk lamp", "home", "online", "pune", "20/01/2024", 0.0, "cash", 0.0, "paid"),
    ("retail_data1", 5, 4, None, 1, 40.0, "desk lamp", "home", "online", "pune", "21/01/2024", 1.0, "cash", 0.0, "paid"),
    ("retail_data1", 6, 5, 1, 2, 10.0, "t-shirt", "apparel", "online", "pune", "31/02/2024", 1.0, "cash", 0.0, "paid"),
    ("retail_data1", 7, 6, 4, 3, 0.25, None, None, "online", "pune", "01/12/2024", 1.0, "upi", 0.5, "paid"),
    ("retail_data2", 1, 1, 1, 1, 40.0, " desk LAMP ", "home", "Online", "pune", "03/04/2024", 2.0, "UPI", 0.1, "paid"),
    ("retail_data2", 2, 3, 3, 1, 40.0, "desk lamp", "home", "online", "pune", "20/01/2024", 5.0, "cash", 0.0, "paid"),
    ("retail_data2", 3, 7, 2, 9, None, "gadget", "misc", "offline", None, "05/04/2024", 3.0, "credit card", 0.0, "paid"),
    ("retail_data2", 4, 8, 5, 2, 12.0, "T-SHIRT", "apparel", None, "New Delhi", "30/04/2024", 5.0, "credit card", 0.25, "paid"),
    ("retail_data2", 5, None, 6, 1, 40.0, "desk lamp", "home", "online", "pune", "02/05/2024", 1.0, "cash", 0.0, "paid"),
    ("retail_data2", 6, 9, 6, 2, 17.0, "t-shirt", "apparel", "offline", "pune", "2024-07-09", 1.0, "cash", 0.0, "paid"),
]

STACKED_SCHEMA = (
    "source string, record_no bigint, transaction_id bigint, customer_id bigint, product_id bigint, "
    "price double, product_name string, category string, purchase_location string, city string, "
    "transaction_date string, quantity double, payment_method string, discount double, "
    "payment_status string"
)


def stacked(spark: SparkSession) -> DataFrame:
    base = spark.createDataFrame(ROWS, STACKED_SCHEMA)
    cust = F.col("customer_id").cast("string")
    with_contacts = base.withColumns(
        {
            "customer_name": F.concat(F.lit("Customer "), cust),
            "email": F.concat(F.lit("c"), cust, F.lit("@example.com")),
            "phone": F.concat(F.lit("55500000"), cust),
        }
    )
    return with_contacts.select("source", "record_no", *FEED_COLUMNS)


def catalogue(spark: SparkSession) -> DataFrame:
    df = spark.createDataFrame(CATALOGUE, "product_id bigint, product_name string, category string, price double")
    return df.withColumn("catalogue_order", F.struct(F.lit("f").alias("_file"), F.col("product_id").alias("_row")))
