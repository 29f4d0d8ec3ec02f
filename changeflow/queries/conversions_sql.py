"""DuckDB reference SQL for `conversions`. Queries that DuckDB cannot express are checked against Python instead."""

SERIALIZE_BINARY = "SELECT _change_id, account_id, to_base64(card_token) AS card_token FROM account_changes"

_AS_BASE64 = """to_base64(unhex(right(
    lpad(hex({0}), 16, '0'), 2 * (length(bin(abs({0}))) // 8 + 1)
)))"""

DECIMAL_TO_BINARY_B64 = f"""
SELECT _change_id, balance, {_AS_BASE64.format("cents")} AS cents_b64, {_AS_BASE64.format("cents // 100")} AS whole_b64
FROM (SELECT *, (balance::DECIMAL(38, 2) * 100)::BIGINT AS cents FROM account_changes)
"""

PARSE_MIXED_DATES = r"""
SELECT _change_id, paid_text, timezone('UTC', clock) AS paid_at, strftime(clock, '%Y-%m-%d') AS report_date
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(paid_text, '\d{4}-\d\d?-\d\d?([T ]\d\d?:\d\d?:\d\d?)?') AND paid_text >= '0001'
                THEN try_strptime(paid_text, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS clock
    FROM payment_changes
)
"""

URI_PARTS = """
SELECT _change_id, receipt_uri,
       if(is_valid, receipt_uri[6 : 4 + slash], NULL) AS bucket_name,
       if(is_valid, receipt_uri[6 + slash :], NULL) AS object_path
FROM (
    SELECT *, strpos(receipt_uri[6:], '/') AS slash, starts_with(receipt_uri, 's3://') AND slash > 1 AS is_valid
    FROM payment_changes
)
"""
