WITH companies AS (
    SELECT DISTINCT company_id, upper(replace(trim(company_name), 'ß', 'SS')) AS company_name, industry,
           company_size, kyb_approval_date, account_manager, plan
    FROM companies_raw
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
ends AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM (SELECT unnest(generate_series(CAST(date_trunc('month', (SELECT min(transaction_date) FROM qt)) AS TIMESTAMP),
                                        CAST(date_trunc('month', (SELECT as_of FROM asof_day)) AS TIMESTAMP),
                                        INTERVAL 1 MONTH)) AS m) AS s
),
rows_at AS (
    SELECT e.month_end, c.company_id,
           (SELECT max(q.transaction_date) FROM qt AS q WHERE q.company_id = c.company_id AND q.transaction_date <= e.month_end) AS latest,
           c.kyb_approval_date
    FROM ends AS e, companies AS c
)
SELECT month_end,
       CASE WHEN latest IS NULL THEN 'not_activated' WHEN latest >= month_end - 30 THEN 'unchurned' ELSE 'churned' END AS churn_flag,
       count(*) AS companies
FROM rows_at WHERE kyb_approval_date <= month_end OR latest IS NOT NULL
GROUP BY 1, 2
