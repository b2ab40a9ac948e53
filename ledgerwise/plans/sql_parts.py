"""Building blocks of the reference SQL (DuckDB dialect) that restates what each query
returns, for comparison in tests. The raw tables are views under their own names.

These helpers only assemble SQL text for the reference statements; the warehouse jobs
themselves never run SQL text built here.
"""

from __future__ import annotations

# Unicode white space, as Java's (?U)\s defines it.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
ISO_MICROS = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
ISO_ANY = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
ISO_ZONED = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def title(x: str) -> str:
    t = trim(x)
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE list_aggregate(list_transform(range(1, length({t}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring({t}, i - 1, 1), '[\\p{{L}}\\p{{N}}]') "
        f"THEN upper(substring({t}, i, 1)) ELSE lower(substring({t}, i, 1)) END), 'string_agg', '') END"
    )


def digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def ymd(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d')::DATE END"
    )


def dmy(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') "
        f"THEN try_strptime({x}, '%d.%m.%Y')::DATE END"
    )


def product(amount: str, rate: str) -> str:
    """amount x rate to nine places: by the rate's whole and fractional part, which both fit."""
    return (
        f"(CAST(CAST({amount} AS DECIMAL(27,9)) * CAST(floor({rate}) AS DECIMAL(10,0)) AS DECIMAL(38,9)) + "
        f"CAST(CAST({amount} AS DECIMAL(27,9)) * CAST({rate} - floor({rate}) AS DECIMAL(9,9)) AS DECIMAL(38,9)))"
    )


def decimal(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]{{0,9}})?') "
        f"THEN TRY_CAST({x} AS DECIMAL(38,9)) END"
    )


def instant(x: str, pattern: str = ISO_MICROS) -> str:
    # More than six fraction digits are cut to microseconds before the cast.
    cut = f"regexp_replace({x}, '(\\.\\d{{6}})\\d+', '\\1')"
    zoned = f"CASE WHEN regexp_matches({x}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {cut} ELSE {cut} || 'Z' END"
    return f"CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END"


def json_scalar(doc: str, path: str) -> str:
    """Text of a scalar at path: strings as themselves, numbers/booleans as JSON text."""
    t = f"json_type({doc}, '{path}')"
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'HUGEINT') "
        f"THEN json_extract({doc}, '{path}')::VARCHAR END"
    )


def json_kind(t: str) -> str:
    return (
        f"CASE {t} WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' "
        f"WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END"
    )


TIE_CUSTOMERS = (
    "first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone_number DESC NULLS LAST, "
    "status DESC NULLS LAST, registration_date DESC NULLS LAST, _source_system DESC NULLS LAST"
)
TIE_ACCOUNTS = (
    "customer_id DESC NULLS LAST, account_number DESC NULLS LAST, account_type DESC NULLS LAST, "
    "currency DESC NULLS LAST, credit_limit DESC NULLS LAST, balance DESC NULLS LAST, "
    "created_at DESC NULLS LAST, _source_system DESC NULLS LAST"
)
TIE_TRANSACTIONS = (
    "account_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, "
    "description DESC NULLS LAST, mcc DESC NULLS LAST, transaction_date DESC NULLS LAST, "
    "_source_system DESC NULLS LAST"
)

CLEAN_CUSTOMER_COLUMNS = f"""
    id AS customer_id,
    {title('first_name')} AS first_name,
    {title('last_name')} AS last_name,
    {digits('phone_number')} AS phone_number,
    upper(status) AS status,
    {ymd('registration_date')} AS registration_date,
    _ingested_at, _source_system"""

CLEAN_ACCOUNT_COLUMNS = f"""
    id AS account_id, customer_id, account_number,
    upper(account_type) AS account_type,
    upper(currency) AS currency_code,
    {decimal('credit_limit')} AS credit_limit,
    {decimal('balance')} AS balance,
    {instant('created_at', ISO_ANY)} AS created_at,
    _ingested_at, _source_system"""

CLEAN_TRANSACTION_COLUMNS = f"""
    transaction_id, account_id, amount,
    upper(currency) AS currency_code,
    {trim('description')} AS description,
    coalesce(mcc, 'UNKNOWN') AS mcc,
    {instant('transaction_date')} AS transaction_timestamp,
    _ingested_at, _source_system"""

# CTEs every statement below can start from ------------------------------------------

STAGING_CTES = f"""
stg_customers AS (
  SELECT {CLEAN_CUSTOMER_COLUMNS}
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, {TIE_CUSTOMERS}) AS rn
        FROM raw_customers) WHERE rn = 1
),
stg_accounts AS (
  SELECT {CLEAN_ACCOUNT_COLUMNS}
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, {TIE_ACCOUNTS}) AS rn
        FROM raw_accounts) WHERE rn = 1
),
stg_transactions AS (
  SELECT {CLEAN_TRANSACTION_COLUMNS} FROM raw_transactions
),
latest_transactions AS (
  SELECT {CLEAN_TRANSACTION_COLUMNS}
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at DESC, {TIE_TRANSACTIONS}) AS rn
        FROM raw_transactions) WHERE rn = 1
),
rate_elements AS (
  SELECT _request_date, _ingested_at, unnest(json_extract(rates_payload, '$[*]')) AS e
  FROM raw_rates
  WHERE CASE WHEN json_valid(rates_payload) THEN json_type(rates_payload) = 'ARRAY' ELSE false END
),
stg_currency_rates AS (
  SELECT _request_date AS rate_date,
         {dmy(json_scalar('e', '$.exchangedate'))} AS exchange_date,
         upper({json_scalar('e', '$.cc')}) AS currency_code,
         CASE WHEN json_type(e, '$.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract(e, '$.rate')::VARCHAR AS DECIMAL(38,9))
              WHEN json_type(e, '$.rate') = 'VARCHAR'
                THEN {decimal(trim("json_extract_string(e, '$.rate')"))} END AS rate_to_uah,
         _ingested_at
  FROM rate_elements
),
event_docs AS (
  SELECT event_payload, _ingested_at, _source_system
  FROM raw_app_events
  WHERE CASE WHEN json_valid(event_payload) THEN json_type(event_payload) = 'OBJECT' ELSE false END
),
stg_app_events AS (
  SELECT {json_scalar('event_payload', '$.eventId')} AS event_id,
         {json_scalar('event_payload', '$.customerId')} AS customer_id,
         {json_scalar('event_payload', '$.eventType')} AS event_type,
         {instant(json_scalar('event_payload', '$.timestamp'), ISO_ZONED)} AS event_timestamp,
         {json_scalar('event_payload', '$.details.device')} AS device,
         {json_scalar('event_payload', '$.details.ipAddress')} AS ip_address,
         {json_scalar('event_payload', '$.details.featureName')} AS feature_name,
         CASE WHEN json_type(event_payload, '$.details') <> 'NULL'
              THEN json_extract(event_payload, '$.details')::VARCHAR END AS details_payload,
         _ingested_at, _source_system
  FROM event_docs
),
stg_mcc_directory AS (
  SELECT mcc_code AS mcc, category_description AS mcc_category_description, _ingested_at
  FROM raw_mcc_codes
)"""


def _type_rule_sql(x: str) -> str:
    lowered = f"lower({x})"
    return (
        f"CASE WHEN {lowered} LIKE 'pokupka:%' THEN 'POS Purchase' "
        f"WHEN {lowered} LIKE 'oplata:%' THEN 'Bill Payment' "
        f"WHEN {lowered} LIKE '%apple.com/bill%' OR {lowered} LIKE '%spotify ab%' THEN 'Online Subscription' "
        f"WHEN {lowered} LIKE 'znyattya gotivky:%' THEN 'ATM Withdrawal' "
        f"WHEN {lowered} LIKE 'perekaz vid%' OR {lowered} LIKE 'perekaz na kartu%' "
        f"OR {lowered} LIKE 'p2p popovnennya%' THEN 'P2P Transfer' "
        f"WHEN {lowered} LIKE 'popovnennya rahunku fop%' THEN 'Business Account Funding' "
        f"WHEN {lowered} LIKE 'povernennya:%' THEN 'Refund' "
        f"WHEN {lowered} LIKE 'interest_charge%' THEN 'System Charge' ELSE 'Other' END"
    )


def _category_sql(x: str) -> str:
    lowered = f"lower({x})"
    return (
        f"CASE WHEN {lowered} LIKE '%perekaz%' OR {lowered} LIKE '%popovnennya%' "
        f"OR {lowered} LIKE '%povernennya%' THEN 'Credit' ELSE 'Debit' END"
    )


def _merchant_name_sql(x: str) -> str:
    lowered = f"lower({x})"
    rest = (
        f"CASE WHEN starts_with({lowered}, 'pokupka: ') THEN substring({x}, 10) "
        f"WHEN starts_with({lowered}, 'oplata: ') THEN substring({x}, 9) ELSE {x} END"
    )
    head = (
        f"CASE WHEN regexp_matches({rest}, '^([^\\n]*?)(?:,| #|$)') "
        f"THEN regexp_extract({rest}, '^([^\\n]*?)(?:,| #|$)', 1) END"
    )
    name = trim(head)
    return f"CASE WHEN {name} <> '' THEN {name} END"


TYPE_RULE = _type_rule_sql("description")
CATEGORY_RULE = _category_sql("description")
MERCHANT_NAME = _merchant_name_sql("description")

# The customer history (default) and the fact without surrogate keys: the version is
# identified by (customer_id, valid_from) and the merchant by (mcc, merchant_name).
HISTORY_CTES = f"""
customer_images AS (
  SELECT {CLEAN_CUSTOMER_COLUMNS}
  FROM (SELECT *, row_number() OVER (PARTITION BY id, _ingested_at ORDER BY {TIE_CUSTOMERS}) AS rn
        FROM raw_customers) WHERE rn = 1
),
customer_changes AS (
  SELECT *, lag(first_name) OVER w AS p_first, lag(last_name) OVER w AS p_last,
         lag(status) OVER w AS p_status, lag(_ingested_at) OVER w AS p_at
  FROM customer_images WINDOW w AS (PARTITION BY customer_id ORDER BY _ingested_at)
),
dim_customer AS (
  SELECT customer_id, first_name, last_name, status, registration_date,
         _ingested_at AS valid_from,
         lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS valid_to,
         lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) IS NULL AS is_current,
         row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at) = 1 AS is_first
  FROM customer_changes
  WHERE p_at IS NULL OR first_name IS DISTINCT FROM p_first OR last_name IS DISTINCT FROM p_last
        OR status IS DISTINCT FROM p_status
)"""

FIRST_IMAGE_CTES = f"""
first_transactions AS (
  SELECT {CLEAN_TRANSACTION_COLUMNS}
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at ASC, {TIE_TRANSACTIONS}) AS rn
        FROM raw_transactions) WHERE rn = 1
)"""

FACT_CTES = f"""
daily_rates AS (
  SELECT currency_code, rate_date, rate_to_uah FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_code, rate_date
                                 ORDER BY _ingested_at DESC, rate_to_uah DESC) AS rn
    FROM stg_currency_rates WHERE rate_to_uah IS NOT NULL) WHERE rn = 1
),
fact AS (
  SELECT t.transaction_id, t.account_id, t.transaction_timestamp, t.mcc, t.description,
         a.customer_id AS owner_id, v.customer_id, v.valid_from AS version_from,
         v.first_name AS version_first_name, v.is_current AS version_is_current,
         CAST(t.transaction_timestamp AS DATE) AS transaction_date_key,
         t.amount AS transaction_amount, t.currency_code,
         CASE WHEN t.currency_code = 'UAH' THEN t.amount
              WHEN t.currency_code IS NOT NULL
                THEN {product('t.amount', 'r.rate_to_uah')}
         END AS transaction_amount_uah,
         CASE WHEN t.mcc NOT IN ('UNKNOWN', '4829') THEN t.mcc END AS merchant_mcc,
         CASE WHEN t.mcc NOT IN ('UNKNOWN', '4829') THEN {MERCHANT_NAME} END AS merchant_name,
         {TYPE_RULE} AS transaction_type,
         {CATEGORY_RULE} AS transaction_category
  FROM latest_transactions t
  JOIN stg_accounts a ON t.account_id = a.account_id
  JOIN dim_customer v ON v.customer_id = a.customer_id
       AND (v.is_first OR v.valid_from <= t.transaction_timestamp)
       AND (v.valid_to IS NULL OR t.transaction_timestamp < v.valid_to)
  LEFT JOIN daily_rates r ON r.currency_code = t.currency_code
       AND r.rate_date = CAST(t.transaction_timestamp AS DATE)
  WHERE t.transaction_timestamp IS NOT NULL
)"""

def with_ctes(select: str, extra: str = "", transactions: str = "latest_transactions") -> str:
    """A statement over every staging table, the history, the fact and ``extra`` CTEs.

    ``transactions`` names the image each fact row is built from.
    """
    more = f",\n{extra}\n" if extra else "\n"
    fact = FACT_CTES.replace("FROM latest_transactions t", f"FROM {transactions} t")
    return f"WITH {STAGING_CTES},\n{FIRST_IMAGE_CTES},\n{HISTORY_CTES},\n{fact}{more}{select}"
