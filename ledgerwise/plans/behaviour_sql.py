"""Reference SQL (DuckDB) for the reports on what customers do, for comparison in tests."""

from ledgerwise.plans.sql_parts import instant, ISO_ZONED, json_scalar, with_ctes

_CUSTOMER = json_scalar("event_payload", "$.customerId")
_AT = instant(json_scalar("event_payload", "$.timestamp"), ISO_ZONED)
_ID = json_scalar("event_payload", "$.eventId")

TRANSFERS_AFTER_FAILED_LOGINS = with_ctes(
    """
SELECT f.transaction_id, f.owner_id AS customer_id, f.transaction_timestamp, f.transaction_amount_uah,
       count(*) AS failed_logins, max(l.failed_at) AS last_failed_at, count(DISTINCT l.ip_address) AS ip_count
FROM fact f JOIN failed l ON l.customer_id = f.owner_id
     AND l.failed_at >= f.transaction_timestamp - INTERVAL 24 HOUR AND l.failed_at < f.transaction_timestamp
WHERE f.transaction_amount < 0 AND f.transaction_type = 'P2P Transfer'
GROUP BY 1, 2, 3, 4""",
    f"""
failed AS (
  SELECT * FROM (
    SELECT {_CUSTOMER} AS customer_id, {_AT} AS failed_at, {json_scalar('event_payload', '$.details.ipAddress')} AS ip_address,
           row_number() OVER (PARTITION BY {_ID} ORDER BY _ingested_at, event_payload) AS rn
    FROM event_docs
    WHERE {json_scalar('event_payload', '$.eventType')} = 'login_failed' AND {_ID} IS NOT NULL
      AND {_CUSTOMER} IS NOT NULL AND {_AT} IS NOT NULL)
  WHERE rn = 1
)""",
)

MCC_AFFINITY = with_ctes(
    """
SELECT a.mcc AS mcc_a, b.mcc AS mcc_b, na.n AS buyers_a, nb.n AS buyers_b, count(*) AS buyers_both,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM buyers)
         / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.mcc < b.mcc
JOIN per_code na ON na.mcc = a.mcc JOIN per_code nb ON nb.mcc = b.mcc
GROUP BY 1, 2, 3, 4""",
    """
buyers AS (
  SELECT DISTINCT owner_id AS customer_id, merchant_mcc AS mcc FROM fact
  WHERE transaction_amount < 0 AND merchant_mcc IS NOT NULL
),
per_code AS (SELECT mcc, count(*) AS n FROM buyers GROUP BY 1)""",
)
