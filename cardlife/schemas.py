"""Declared schemas of the four raw landed tables.

Raw tables keep dates and numbers that arrive as text as strings; the
cleaning operators convert them.  Column order matters: raw files are bound
to these names by position.
"""

from pyspark.sql import types as T

COMPANIES_RAW = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("company_size", T.StringType()),
        T.StructField("kyb_approval_date", T.DateType()),
        T.StructField("account_manager", T.StringType()),
        T.StructField("plan", T.StringType()),
    ]
)

CARDS_RAW = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("cardholder_name", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("issued_date", T.DateType()),
        T.StructField("activation_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("card_limit", T.DecimalType(10, 0)),
    ]
)

TRANSACTIONS_RAW = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("amount", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

SUPPORT_TICKETS_RAW = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("ticket_type", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("resolved_date", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("satisfaction_score", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "companies_raw": COMPANIES_RAW,
    "cards_raw": CARDS_RAW,
    "transactions_raw": TRANSACTIONS_RAW,
    "support_tickets_raw": SUPPORT_TICKETS_RAW,
}

# Key column of each raw table: its first column.
RAW_KEYS = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# The columns that define a transaction; ingested_at only records the load.
TRANSACTION_SOURCE_COLUMNS = [f.name for f in TRANSACTIONS_RAW.fields if f.name != "ingested_at"]

AMOUNT = T.DecimalType(15, 2)
SATISFACTION = T.DecimalType(3, 1)
