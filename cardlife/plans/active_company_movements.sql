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
am AS (
    SELECT DISTINCT company_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m FROM qt WHERE company_id IS NOT NULL
),
spine AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS p FROM am),
firsts AS (SELECT company_id, min(m) AS first_m FROM am GROUP BY company_id),
kinds AS (
    SELECT a.m AS p, a.m = f.first_m AS is_new, b.company_id IS NOT NULL AS goes_on
    FROM am AS a JOIN firsts AS f ON f.company_id = a.company_id
    LEFT JOIN am AS b ON b.company_id = a.company_id AND b.m = CAST(a.m - INTERVAL 1 MONTH AS DATE)
),
gone AS (
    SELECT CAST(a.m + INTERVAL 1 MONTH AS DATE) AS p
    FROM am AS a LEFT JOIN am AS b ON b.company_id = a.company_id AND b.m = CAST(a.m + INTERVAL 1 MONTH AS DATE)
    WHERE b.company_id IS NULL
)
SELECT s.p AS period_date,
       (SELECT count(*) FROM kinds AS k WHERE k.p = s.p) AS active,
       (SELECT count(*) FROM kinds AS k WHERE k.p = s.p AND k.is_new) AS "new",
       (SELECT count(*) FROM kinds AS k WHERE k.p = s.p AND k.goes_on) AS continuing,
       (SELECT count(*) FROM kinds AS k WHERE k.p = s.p AND NOT k.is_new AND NOT k.goes_on) AS returning,
       (SELECT count(*) FROM gone AS g WHERE g.p = s.p) AS lapsed
FROM spine AS s
