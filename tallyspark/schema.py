"""Column names, declared types and fixed values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen data columns of a transaction feed, in the first feed's order.
FEED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "customer_name",
    "product_id",
    "price",
    "product_name",
    "category",
    "purchase_location",
    "city",
    "transaction_date",
    "quantity",
    "payment_method",
    "discount",
    "payment_status",
    "email",
    "phone",
)

ID_COLUMNS = ("transaction_id", "customer_id", "product_id")
DOUBLE_COLUMNS = ("price", "quantity", "discount")

FEED_TYPES: dict[str, T.DataType] = {
    name: (
        T.LongType()
        if name in ID_COLUMNS
        else T.DoubleType()
        if name in DOUBLE_COLUMNS
        else T.StringType()
    )
    for name in FEED_COLUMNS
}

# Columns a feed must carry; the others become NULL when a feed lacks them.
REQUIRED_FEED_COLUMNS = (
    "record_no",
    "transaction_id",
    "customer_id",
    "product_id",
    "price",
    "transaction_date",
    "quantity",
)

FEED_SCHEMA = T.StructType(
    [T.StructField("record_no", T.LongType(), False)]
    + [T.StructField(n, FEED_TYPES[n], True) for n in FEED_COLUMNS]
)

STACKED_COLUMNS = ("source", "record_no") + FEED_COLUMNS

CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)

CITY_REGION_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType(), False),
        T.StructField("region", T.StringType(), False),
        T.StructField("state", T.StringType(), False),
    ]
)

MANUAL_SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType(), False),
        T.StructField("sold_on", T.DateType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.DoubleType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)

ERASURE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("email", T.StringType(), True),
    ]
)

# Source names of the two transaction feeds; they sort in feed priority order.
FEED_SOURCES = ("retail_data1", "retail_data2")

# Text values read as missing, compared whole and case-sensitively.  These are
# the default missing-value markers of the pandas spreadsheet reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The shared account that records anonymous walk-in sales.
WALK_IN_CUSTOMER_ID = 10000000001

# Fixed replacement values for personal data.
EMAIL_MASK = "****@****.***"
PHONE_MASK = "**********"

# Text columns that curation trims and title-cases.
STANDARDIZED_COLUMNS = (
    "product_name",
    "category",
    "city",
    "payment_method",
    "purchase_location",
    "payment_status",
)

CURATED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "customer_name",
    "product_id",
    "price",
    "product_name",
    "category",
    "purchase_location",
    "city",
    "transaction_date",
    "quantity",
    "payment_method",
    "discount",
    "payment_status",
    "source",
    "email_masked",
    "phone_masked",
    "revenue",
    "year_month",
    "year",
    "month",
    "month_name",
    "quarter",
)

REVENUE_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(28, 2)
