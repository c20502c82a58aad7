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
tickets AS (
    SELECT company_id, ticket_type, created_date,
           CASE WHEN regexp_full_match(resolved_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(resolved_date AS DATE) END AS resolved_date
    FROM (SELECT DISTINCT * FROM support_tickets_raw) AS d
),
counted AS (
    SELECT t.ticket_type, t.company_id, coalesce(t.resolved_date <= t.created_date + 30, FALSE) AS solved,
           NOT EXISTS (SELECT 1 FROM qt AS q WHERE q.company_id = t.company_id
                       AND q.transaction_date BETWEEN t.created_date + 30 AND t.created_date + 60) AS stopped
    FROM tickets AS t CROSS JOIN asof_day
    WHERE t.created_date + 60 <= asof_day.as_of
      AND EXISTS (SELECT 1 FROM qt AS q WHERE q.company_id = t.company_id
                  AND q.transaction_date BETWEEN t.created_date - 30 AND t.created_date)
)
SELECT ticket_type, solved, count(*) AS tickets, count(DISTINCT company_id) AS companies,
       count(*) FILTER (WHERE stopped) AS stopped, count(*) FILTER (WHERE stopped) / count(*) AS stop_rate
FROM counted GROUP BY ticket_type, solved
