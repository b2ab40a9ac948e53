"""Reference SQL (DuckDB) for app events in the star schema, for comparison in tests."""

from ledgerwise.plans.sql_parts import ISO_ZONED, instant, json_scalar, with_ctes

# Without the surrogate keys; the customer's version shows in its start instead.
FACT_APP_EVENTS = with_ctes(
    """
SELECT CAST(e.event_timestamp AS DATE) AS event_date_key, e.event_id, e.customer_id, v.status AS customer_status,
       e.event_type, e.event_timestamp, e.device, e.ip_address, e.feature_name, v.valid_from
FROM events e LEFT JOIN dim_customer v ON v.customer_id = e.customer_id
     AND (v.is_first OR v.valid_from <= e.event_timestamp) AND (v.valid_to IS NULL OR e.event_timestamp < v.valid_to)
WHERE e.rn = 1""",
    f"""
events AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at, event_payload) AS rn
  FROM (SELECT {json_scalar('event_payload', '$.eventId')} AS event_id,
               {json_scalar('event_payload', '$.customerId')} AS customer_id,
               {json_scalar('event_payload', '$.eventType')} AS event_type,
               {instant(json_scalar('event_payload', '$.timestamp'), ISO_ZONED)} AS event_timestamp,
               {json_scalar('event_payload', '$.details.device')} AS device,
               {json_scalar('event_payload', '$.details.ipAddress')} AS ip_address,
               {json_scalar('event_payload', '$.details.featureName')} AS feature_name,
               _ingested_at, event_payload
        FROM event_docs)
  WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
)""",
)

DISPUTED_TRANSACTIONS = with_ctes(
    """
SELECT d.event_id, d.opened_at, d.customer_id, d.transaction_id, f.transaction_id IS NOT NULL AS in_fact,
       f.transaction_date_key AS transaction_date, f.transaction_amount, f.currency_code, f.transaction_amount_uah,
       f.merchant_name, d.customer_id = f.owner_id AS opened_by_owner
FROM disputes d LEFT JOIN fact f ON f.transaction_id = d.transaction_id
WHERE d.rn = 1""",
    f"""
disputes AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at, event_payload) AS rn
  FROM (SELECT {json_scalar('event_payload', '$.eventId')} AS event_id,
               {json_scalar('event_payload', '$.customerId')} AS customer_id,
               {instant(json_scalar('event_payload', '$.timestamp'), ISO_ZONED)} AS opened_at,
               {json_scalar('event_payload', '$.details.transactionId')} AS transaction_id,
               _ingested_at, event_payload
        FROM event_docs
        WHERE {json_scalar('event_payload', '$.eventType')} = 'support_chat_initiated'
          AND {json_scalar('event_payload', '$.details.topic')} = 'Dispute Transaction')
  WHERE event_id IS NOT NULL AND transaction_id IS NOT NULL
)""",
)
