WITH clean_txn AS (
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
m AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS period_date, CAST(sum(amount) AS DECIMAL(25, 2)) AS volume,
           count(*) AS transactions, count(DISTINCT company_id) AS active_companies
    FROM qt GROUP BY 1
)
SELECT c.period_date, c.volume, c.transactions, c.active_companies,
       CASE WHEN p.volume <> 0 THEN (CAST(c.volume AS DOUBLE) - CAST(p.volume AS DOUBLE)) / CAST(p.volume AS DOUBLE) END AS volume_growth,
       CASE WHEN p.transactions <> 0 THEN (c.transactions - p.transactions) / p.transactions END AS transactions_growth,
       CASE WHEN p.active_companies <> 0 THEN (c.active_companies - p.active_companies) / p.active_companies END AS active_companies_growth
FROM m AS c LEFT JOIN m AS p ON p.period_date = CAST(c.period_date - INTERVAL 1 MONTH AS DATE)
