"""Convert values before writing them to a destination. None of these queries requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.changes import CHANGE_ID
from changeflow.functions import decimals
from changeflow.functions.serialize import as_base64
from changeflow.functions.text import parse_s3_uri
from changeflow.functions.times import parse_mixed_timestamp, utc_date
from changeflow.operators import staging
from changeflow.queries.lake import Lake


def staging_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the account feed for untyped staging: nested columns as JSON, binary unchanged, the rest as strings."""
    return staging.flatten_to_text(Lake(spark, data_dir).feed("accounts"))


def serialize_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize payment line items and extras as JSON strings."""
    payments = staging.nested_to_json(Lake(spark, data_dir).feed("payments"))
    return payments.select(CHANGE_ID, "payment_id", "line_items", "extras")


def serialize_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode account card tokens as base64 strings."""
    accounts = staging.binary_to_base64(Lake(spark, data_dir).feed("accounts"))
    return accounts.select(CHANGE_ID, "account_id", "card_token")


def binary_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary payment amounts as both signed and unsigned decimals."""
    payments = Lake(spark, data_dir).feed("payments")
    amount = col("amount_bytes")
    return payments.select(
        CHANGE_ID,
        decimals.binary_to_decimal(amount, scale=4).alias("signed_amount"),
        decimals.binary_to_decimal(amount, scale=4, signed=False).alias(
            "unsigned_amount"
        ),
    )


def base64_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode base64 payment fees as decimals, reporting an error reason when decoding fails."""
    payments = Lake(spark, data_dir).feed("payments")
    encoded_fee = col("fee_base64")
    decoded = payments.withColumn(
        "fee", decimals.base64_to_decimal(encoded_fee, scale=2)
    )
    return decoded.select(
        CHANGE_ID,
        "fee",
        decimals.base64_error_reason(encoded_fee, col("fee")).alias("problem"),
    )


def decimal_to_binary_b64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert account balances to base64-encoded big-endian bytes, in both cents and whole units."""
    accounts = Lake(spark, data_dir).feed("accounts")
    balance = col("balance")
    return accounts.select(
        CHANGE_ID,
        balance,
        as_base64(decimals.decimal_to_binary(balance, scale=2)).alias("cents_b64"),
        as_base64(decimals.decimal_to_binary(balance, scale=0)).alias("whole_b64"),
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payment timestamps from strings in any of three supported formats."""
    parsed = (
        Lake(spark, data_dir)
        .feed("payments")
        .withColumn("paid_at", parse_mixed_timestamp(col("paid_text")))
    )
    report_date = utc_date(parsed.paid_at).cast("string")
    return parsed.select(
        CHANGE_ID, "paid_text", "paid_at", report_date.alias("report_date")
    )


def uri_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each payment's receipt URI into its S3 bucket and object path."""
    payments = Lake(spark, data_dir).feed("payments")
    bucket, path = parse_s3_uri(col("receipt_uri"))
    return payments.select(
        CHANGE_ID, "receipt_uri", bucket.alias("bucket_name"), path.alias("object_path")
    )
