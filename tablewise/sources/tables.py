"""Declared schemas and readers for the input tables.

Every reader takes the folder that holds ``<name>.parquet`` and reads it with
a declared schema, so a changed upstream type fails loudly instead of being
silently re-inferred.  Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_FILE_SCHEMA = _schema(
    ("customer_id", _L), ("title", _S), ("first_name", _S), ("middle_name", _S),
    ("last_name", _S), ("suffix", _S), ("address_line1", _S), ("address_line2", _S),
    ("city", _S), ("state_province_name", _S), ("country_region_name", _S),
    ("postal_code", _S), ("phone_number", _S), ("birth_date", _S), ("education", _S),
    ("occupation", _S), ("gender", _S), ("marital_status", _S), ("home_owner_flag", _I),
    ("number_cars_owned", _I), ("number_children_at_home", _I), ("total_children", _I),
    ("yearly_income", _L),
)

MONTH_SPEND_SCHEMA = _schema(("customer_id", _L), ("ave_month_spend", _D))
BIKE_BUYER_SCHEMA = _schema(("customer_id", _L), ("bike_buyer", _I))

CREDIT_SCHEMA = _schema(
    ("account_id", _L), ("limit_bal", _L), ("sex", _I), ("education", _I), ("marriage", _I),
    ("age", _I), ("pay_0", _I), ("pay_2", _I), ("pay_3", _I), ("pay_4", _I), ("pay_5", _I),
    ("pay_6", _I), ("bill_amt1", _L), ("bill_amt2", _L), ("bill_amt3", _L), ("bill_amt4", _L),
    ("bill_amt5", _L), ("bill_amt6", _L), ("pay_amt1", _L), ("pay_amt2", _L), ("pay_amt3", _L),
    ("pay_amt4", _L), ("pay_amt5", _L), ("pay_amt6", _L), ("default_payment_next_month", _I),
)

CRAWL_RUNS_SCHEMA = _schema(
    ("run_id", _L), ("search_id", _L), ("index_url", _S), ("started_at", _TS),
    ("finished_at", _TS), ("status", _S),
)
INDEX_PAGES_SCHEMA = _schema(
    ("page_id", _L), ("run_id", _L), ("page_no", _I), ("url", _S), ("fetched_at", _TS),
    ("ingested_at", _TS), ("html", _S),
)
DETAIL_PAGES_SCHEMA = _schema(
    ("fetch_id", _L), ("run_id", _L), ("url", _S), ("fetched_at", _TS), ("ingested_at", _TS),
    ("http_status", _I), ("html", _S),
)
SUBSCRIBERS_SCHEMA = _schema(
    ("subscriber_id", _L), ("search_id", _L), ("address", _S), ("subscribed_at", _TS),
    ("unsubscribed_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "shoppers": CUSTOMER_FILE_SCHEMA,
    "prospects": CUSTOMER_FILE_SCHEMA,
    "month_spend": MONTH_SPEND_SCHEMA,
    "bike_buyer": BIKE_BUYER_SCHEMA,
    "credit_accounts": CREDIT_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "index_pages": INDEX_PAGES_SCHEMA,
    "detail_pages": DETAIL_PAGES_SCHEMA,
    "subscribers": SUBSCRIBERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
