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
activity AS (
    SELECT company_id, CAST(date_trunc('month', transaction_date) AS DATE) AS period_date,
           count(*) AS transactions, sum(amount) AS transaction_volume,
           count(DISTINCT card_id) AS active_cards, max(transaction_date) AS last_txn_in_month
    FROM qt GROUP BY ALL
),
activated AS (SELECT company_id, count(DISTINCT card_id) AS activated_cards FROM qt GROUP BY company_id),
util AS (
    SELECT m.period_date, m.company_id, c.company_name, m.transactions, m.transaction_volume, m.active_cards,
           a.activated_cards, m.last_txn_in_month,
           CASE WHEN a.activated_cards > 0
                THEN CAST(CAST((200 * m.active_cards + a.activated_cards) // (2 * a.activated_cards) AS DECIMAL(12, 0)) / 100 AS DECIMAL(10, 2))
           END AS card_utilization
    FROM activity AS m
    LEFT JOIN activated AS a ON m.company_id IS NOT DISTINCT FROM a.company_id
    LEFT JOIN (SELECT company_id, company_name FROM companies) AS c ON m.company_id = c.company_id
),
peer AS (
    SELECT period_date,
           CAST(CAST((200 * sum(transactions) + count(*)) // (2 * count(*)) AS DECIMAL(22, 0)) / 100 AS DECIMAL(20, 2)) AS avg_txns_month
    FROM activity GROUP BY period_date
),
engagement AS (
    SELECT u.period_date, u.company_id, u.company_name, u.transactions, u.transaction_volume, u.active_cards,
           u.activated_cards, u.card_utilization, u.last_txn_in_month, p.avg_txns_month,
           CASE WHEN u.transactions >= p.avg_txns_month AND u.card_utilization > 0.70 THEN 'High Engagement'
                WHEN u.transactions < 0.5 * p.avg_txns_month OR u.card_utilization < 0.40 THEN 'Low Engagement'
                ELSE 'Medium Engagement' END AS engagement_label
    FROM util AS u JOIN peer AS p ON u.period_date = p.period_date
)
SELECT period_date, company_id, company_name, active_cards, activated_cards, card_utilization FROM util
