WITH cards AS (
    SELECT card_id, company_id, cardholder_name, card_type, issued_date,
           CASE WHEN regexp_full_match(activation_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(activation_date AS DATE) END AS activation_date,
           status, card_limit
    FROM (SELECT DISTINCT * FROM cards_raw) AS d
),
clean_txn AS (
    SELECT transaction_id, card_id, company_id, transaction_date,
           TRY_CAST(trim(amount) AS DECIMAL(15, 2)) AS amount, currency,
           nullif(merchant_name, '') AS merchant_name, category, transaction_type, status
    FROM (
        SELECT DISTINCT transaction_id, card_id, company_id, transaction_date, amount, currency,
               merchant_name, category, transaction_type, status
        FROM transactions_raw
    ) AS d
),
bound AS (SELECT CAST(date_trunc('month', max(transaction_date)) AS DATE) AS m FROM clean_txn),
trimmed AS (SELECT t.* FROM clean_txn AS t, bound WHERE t.transaction_date < bound.m),
asof_day AS (SELECT max(transaction_date) AS as_of FROM trimmed),
qt AS (
    SELECT * FROM trimmed
    WHERE lower(status) = 'success' AND lower(transaction_type) IN ('purchase', 'cash_withdrawal') AND amount > 0
),
used AS (SELECT card_id, max(transaction_date) AS last_txn_date FROM qt GROUP BY card_id)
SELECT a.card_id, a.company_id, u.last_txn_date, CAST(asof_day.as_of - u.last_txn_date AS INTEGER) AS days_idle
FROM (SELECT DISTINCT card_id, company_id FROM cards WHERE status = 'active') AS a
CROSS JOIN asof_day
LEFT JOIN used AS u ON u.card_id = a.card_id
WHERE u.last_txn_date IS NULL OR u.last_txn_date < asof_day.as_of - 30
