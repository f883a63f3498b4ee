"""Column layouts of the records this library reads and writes.

The names must match the producers and consumers of the data exactly, so they
are spelled out here once and used everywhere else.
"""

from __future__ import annotations

# Fields of a raw card transaction, in file order (the message JSON keys).
RAW_FIELDS = [
    "User", "Card", "Year", "Month", "Day", "Time", "Amount", "Use Chip",
    "Merchant Name", "Merchant City", "Merchant State", "Zip", "MCC",
    "Errors?", "Is Fraud?",
]

# Columns of a curated transaction row, in storage order.
CURATED_FIELDS = [
    "User", "Card", "event_time", "Hour", "DayOfWeek", "Amount",
    "Merchant Name", "Merchant City", "Errors", "Is Fraud",
]

CURATED_TYPES = ("User string, Card string, event_time timestamp, Hour int, DayOfWeek string, Amount double, "
                 "`Merchant Name` string, `Merchant City` string, Errors string, `Is Fraud` string")

# Columns of the older batch-file layout that the report loader still reads.
LEGACY_FIELDS = [
    "Card", "Transaction_Date", "Transaction_Time", "Amount_VND",
    "Merchant_Name", "Merchant_City", "Errors", "Is Fraud",
]

LAYOUTS = {"curated": CURATED_FIELDS, "raw": RAW_FIELDS, "legacy": LEGACY_FIELDS}

# Report row fields sent to the reporting endpoint: the basic set, then the
# extra calendar and flag fields of the full set.
REPORT_BASIC_FIELDS = [
    "User", "Date&Time", "Amount", "Merchant Name", "Merchant City",
    "Errors?", "Is Fraud?", "TxnDate", "Hour",
]
REPORT_EXTRA_FIELDS = [
    "TimeBucket60Min", "TimeBucket2H", "DayOfWeekNum", "DayOfWeekName",
    "IsWeekend", "HasErrorFlag", "IsFraudFlag",
]
REPORT_FULL_FIELDS = REPORT_BASIC_FIELDS + REPORT_EXTRA_FIELDS

# Parquet table columns (snake case) and the layout field each one holds.
SOURCE_TABLE_COLUMNS = {
    "user_id": "User", "card": "Card", "txn_year": "Year", "txn_month": "Month",
    "txn_day": "Day", "txn_time": "Time", "amount": "Amount",
    "use_chip": "Use Chip", "merchant_name": "Merchant Name",
    "merchant_city": "Merchant City", "merchant_state": "Merchant State",
    "zip": "Zip", "mcc": "MCC", "errors": "Errors?", "is_fraud": "Is Fraud?",
}
CURATED_TABLE_COLUMNS = {
    "user_id": "User", "card": "Card", "event_time": "event_time",
    "hour": "Hour", "day_of_week": "DayOfWeek", "amount": "Amount",
    "merchant_name": "Merchant Name", "merchant_city": "Merchant City",
    "errors": "Errors", "is_fraud": "Is Fraud",
}

# Start of time for an export that has never run.
EPOCH_MARK = "1970-01-01T00:00:00Z"

# Rate used when no stored or fetched USD/VND rate exists for a day.
DEFAULT_USD_VND_RATE = 25000.0

# Rows per request sent to the reporting endpoint.
REPORT_CHUNK_SIZE = 100
