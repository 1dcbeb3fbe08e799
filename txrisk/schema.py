"""Column layouts of the transaction layers."""

from pyspark.sql import types as T

# The 12 ingest fields, in the order CSV files bind them by position.
TXN_FIELDS = [
    ("transaction_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("amount", T.DoubleType()),
    ("merchant_id", T.StringType()),
    ("merchant_category", T.StringType()),
    ("user_id", T.StringType()),
    ("card_number_hash", T.StringType()),
    ("location_lat", T.DoubleType()),
    ("location_lon", T.DoubleType()),
    ("device_id", T.StringType()),
    ("ip_address", T.StringType()),
    ("is_fraud", T.IntegerType()),
]
TXN_COLUMNS = [name for name, _ in TXN_FIELDS]
TXN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TXN_FIELDS])

# Fields declared required by the ingest schema (not enforced by file readers).
REQUIRED_COLUMNS = ["transaction_id", "timestamp", "amount", "user_id"]

LINEAGE_COLUMNS = ["ingestion_timestamp", "ingestion_date", "source_file"]
BRONZE_COLUMNS = TXN_COLUMNS + LINEAGE_COLUMNS

SILVER_ADDED = [
    "is_amount_valid", "quality_flag", "has_valid_location",
    "cleansed_timestamp", "processing_date",
    "transaction_hour", "transaction_day_of_week", "is_weekend",
    "amount_category", "silver_row_id",
]
SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_ADDED

GOLD_ADDED = [
    "unix_timestamp", "prev_tx_timestamp", "time_since_last_tx",
    "user_tx_count_24h", "user_tx_count_7d", "user_tx_count_30d",
    "user_avg_amount_24h", "user_avg_amount_7d", "user_std_amount_7d", "user_max_amount_7d",
    "velocity_score", "amount_deviation_ratio", "is_amount_anomaly", "is_night_tx",
    "merchant_fraud_rate", "category_fraud_rate",
]
GOLD_COLUMNS = SILVER_COLUMNS + GOLD_ADDED

# Columns the model never sees: identifiers, lineage and raw times.
MODEL_EXCLUDED = [
    "transaction_id", "user_id", "timestamp", "is_fraud",
    "ingestion_timestamp", "ingestion_date", "source_file",
    "cleansed_timestamp", "processing_date", "unix_timestamp",
    "prev_tx_timestamp", "silver_row_id", "card_number_hash",
    "device_id", "ip_address",
]
CATEGORICAL_INPUTS = ["merchant_id", "merchant_category", "quality_flag", "amount_category"]

# Model inputs in feature order: row fields first, then each window's
# statistics together, then gap, deviation, flags and risk rates.
MODEL_INPUTS = [
    "amount", "merchant_id", "merchant_category", "location_lat", "location_lon",
    "is_amount_valid", "quality_flag", "has_valid_location",
    "transaction_hour", "transaction_day_of_week", "is_weekend", "amount_category",
    "user_tx_count_24h", "user_avg_amount_24h",
    "user_tx_count_7d", "user_avg_amount_7d", "user_std_amount_7d", "user_max_amount_7d",
    "user_tx_count_30d", "time_since_last_tx", "velocity_score",
    "amount_deviation_ratio", "is_amount_anomaly", "is_night_tx",
    "merchant_fraud_rate", "category_fraud_rate",
]
