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
silence AS (
    SELECT n.idle_days, q.company_id, q.transaction_date + CAST(n.idle_days AS INTEGER) + 1 AS f
    FROM (SELECT DISTINCT company_id, transaction_date FROM qt WHERE company_id IS NOT NULL) AS q
    CROSS JOIN range(1, 91) AS n(idle_days) CROSS JOIN asof_day
    WHERE q.transaction_date + CAST(n.idle_days AS INTEGER) + 61 <= asof_day.as_of
      AND NOT EXISTS (SELECT 1 FROM qt AS o WHERE o.company_id = q.company_id AND o.transaction_date > q.transaction_date
                      AND o.transaction_date <= q.transaction_date + CAST(n.idle_days AS INTEGER) + 1)
),
ended AS (
    SELECT s.*, EXISTS (SELECT 1 FROM qt AS o WHERE o.company_id = s.company_id AND o.transaction_date > s.f
                        AND o.transaction_date <= s.f + 60) AS back
    FROM silence AS s
)
SELECT CAST(n.idle_days AS INTEGER) AS idle_days, count(e.f) AS silences, count(*) FILTER (WHERE e.back) AS returned,
       count(*) FILTER (WHERE e.back) / nullif(count(e.f), 0) AS return_rate
FROM range(1, 91) AS n(idle_days) LEFT JOIN ended AS e USING (idle_days)
GROUP BY n.idle_days
