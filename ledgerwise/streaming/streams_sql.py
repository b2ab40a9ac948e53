"""Reference SQL (DuckDB) for the final results of the streaming jobs, for comparison
in tests. Each states the result over the whole log, in load order."""

from ledgerwise.plans.sql_parts import with_ctes

STAGED_EVENTS = with_ctes("SELECT * FROM stg_app_events")

EVENT_COUNTS_HOURLY = with_ctes("""
SELECT time_bucket(INTERVAL 1 HOUR, r.event_timestamp) AS window_start, r.event_type,
       count(*) AS event_count
FROM counted r JOIN marks m ON r._ingested_at = m._ingested_at
WHERE m.watermark IS NULL OR r.event_timestamp >= m.watermark
GROUP BY 1, 2""", """
counted AS (
  SELECT * FROM stg_app_events WHERE event_timestamp IS NOT NULL AND event_type IS NOT NULL
),
marks AS (
  SELECT _ingested_at,
         max(load_max) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 HOUR AS watermark
  FROM (SELECT _ingested_at, max(event_timestamp) AS load_max FROM counted GROUP BY 1)
)""")

APP_SESSIONS = with_ctes("""
SELECT customer_id, min(event_timestamp) AS session_start,
       max(event_timestamp) + INTERVAL 30 MINUTE AS session_end, count(*) AS event_count
FROM (SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                             OR event_timestamp >= lag(event_timestamp) OVER w + INTERVAL 30 MINUTE
                           THEN 1 ELSE 0 END AS new_session
            FROM firsts WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id)))
GROUP BY customer_id, session""", """
firsts AS (
  SELECT event_id, customer_id, event_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at,
           customer_id NULLS FIRST, event_timestamp NULLS FIRST) AS rn
    FROM stg_app_events
    WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL)
  WHERE rn = 1
)""")

DAILY_SPEND = with_ctes("""
SELECT transaction_date_key AS transaction_date, customer_id,
       CAST(coalesce(sum(CASE WHEN transaction_amount < 0 AND transaction_amount_uah IS NOT NULL
                              THEN -transaction_amount_uah END), 0) AS DECIMAL(38,9)) AS debit_uah,
       count(*) AS transaction_count
FROM fact GROUP BY 1, 2""", transactions="first_transactions")
