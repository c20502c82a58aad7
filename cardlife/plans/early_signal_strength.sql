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
span AS (
    SELECT company_id, min(transaction_date) AS first_txn_date, max(transaction_date) AS last_txn_date
    FROM qt GROUP BY company_id
),
act AS (
    SELECT q.company_id,
           count(*) FILTER (WHERE q.transaction_date <= s.first_txn_date + 14) AS a14,
           count(*) FILTER (WHERE q.transaction_date <= s.first_txn_date + 30) AS a30,
           count(*) FILTER (WHERE q.transaction_date <= s.first_txn_date + 45) AS a45,
           count(*) FILTER (WHERE q.transaction_date <= s.first_txn_date + 60) AS a60,
           sum(q.amount) FILTER (WHERE q.transaction_date <= s.first_txn_date + 60) AS v60,
           count(*) FILTER (WHERE q.transaction_date > s.first_txn_date
                            AND q.transaction_date <= s.first_txn_date + 60) AS after_first
    FROM qt AS q JOIN span AS s ON q.company_id = s.company_id
    GROUP BY q.company_id
),
kyb AS (
    SELECT k.company_id, k.kyb_approval_date, count(*) AS n
    FROM (SELECT DISTINCT company_id, kyb_approval_date FROM companies) AS k
    JOIN qt AS q ON q.company_id = k.company_id
     AND q.transaction_date >= k.kyb_approval_date AND q.transaction_date < k.kyb_approval_date + 30
    GROUP BY k.company_id, k.kyb_approval_date
),
feat AS (
    SELECT c.company_id, c.company_name, c.industry, c.company_size, c.kyb_approval_date,
           c.account_manager, c.plan,
           CAST(coalesce(kyb.n, 0) AS BIGINT) AS kyb_30d_txns,
           s.first_txn_date, s.last_txn_date,
           CAST(asof_day.as_of - s.first_txn_date AS INTEGER) AS days_since_first_txn,
           CAST(asof_day.as_of - s.last_txn_date AS INTEGER) AS days_since_last_txn,
           CAST(coalesce(a.a14, 0) AS BIGINT) AS activation_14d_txns,
           CAST(coalesce(a.a30, 0) AS BIGINT) AS activation_30d_txns,
           CAST(coalesce(a.a45, 0) AS BIGINT) AS activation_45d_txns,
           CAST(coalesce(a.a60, 0) AS BIGINT) AS activation_60d_txns,
           CAST(coalesce(a.v60, 0) AS DECIMAL(25, 2)) AS activation_60d_volume,
           CAST(coalesce(a.after_first, 0) AS BIGINT) AS after_first
    FROM companies AS c
    CROSS JOIN asof_day
    LEFT JOIN span AS s ON c.company_id = s.company_id
    LEFT JOIN act AS a ON c.company_id = a.company_id
    LEFT JOIN kyb ON kyb.company_id = c.company_id AND kyb.kyb_approval_date = c.kyb_approval_date
),
lf AS (
    SELECT *,
           CASE WHEN days_since_first_txn BETWEEN 0 AND 60 THEN 1 ELSE 0 END AS is_early_stage,
           CASE WHEN first_txn_date IS NULL THEN 'not_activated'
                WHEN days_since_last_txn <= 30 THEN 'unchurned' ELSE 'churned' END AS churn_flag,
           CASE WHEN days_since_first_txn BETWEEN 0 AND 14 THEN '0-14'
                WHEN days_since_first_txn BETWEEN 15 AND 30 THEN '15-30'
                WHEN days_since_first_txn BETWEEN 31 AND 45 THEN '31-45'
                WHEN days_since_first_txn BETWEEN 46 AND 60 THEN '46-60' END AS life_cycle_bucket,
           CASE WHEN days_since_first_txn BETWEEN 0 AND 14 THEN 1
                WHEN days_since_first_txn BETWEEN 15 AND 30 THEN 2
                WHEN days_since_first_txn BETWEEN 31 AND 45 THEN 3
                WHEN days_since_first_txn BETWEEN 46 AND 60 THEN 4 END AS life_cycle_bucket_sort
    FROM feat
),
tickets AS (
    SELECT company_id, ticket_type, created_date,
           CASE WHEN regexp_full_match(resolved_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(resolved_date AS DATE) END AS resolved_date
    FROM (SELECT DISTINCT * FROM support_tickets_raw) AS d
),
cohort AS (
    SELECT DISTINCT company_id, churn_flag, first_txn_date AS f, CAST(h.n AS INTEGER) AS n
    FROM lf CROSS JOIN (VALUES (14), (30), (45), (60)) AS h(n)
    WHERE is_early_stage = 0 AND churn_flag IN ('churned', 'unchurned') AND company_id IS NOT NULL
),
spend AS (
    SELECT c.company_id, c.n, count(*) AS transactions, sum(amount) AS volume,
           count(DISTINCT transaction_date) AS active_days, count(DISTINCT card_id) AS active_cards
    FROM cohort AS c JOIN qt AS q ON q.company_id = c.company_id AND q.transaction_date BETWEEN c.f AND c.f + c.n
    GROUP BY c.company_id, c.n
),
refused AS (
    SELECT c.company_id, c.n, count(*) AS declines
    FROM cohort AS c JOIN trimmed AS q ON q.company_id = c.company_id AND q.transaction_date BETWEEN c.f AND c.f + c.n
    WHERE lower(q.status) = 'declined' AND lower(q.transaction_type) IN ('purchase', 'cash_withdrawal')
    GROUP BY c.company_id, c.n
),
asked AS (
    SELECT c.company_id, c.n, count(*) AS tickets
    FROM cohort AS c JOIN tickets AS t ON t.company_id = c.company_id AND t.created_date BETWEEN c.f AND c.f + c.n
    GROUP BY c.company_id, c.n
),
wide AS (
    SELECT c.churn_flag, c.n, s.transactions, s.volume, s.active_days, s.active_cards, r.declines, a.tickets
    FROM cohort AS c LEFT JOIN spend AS s USING (company_id, n) LEFT JOIN refused AS r USING (company_id, n)
    LEFT JOIN asked AS a USING (company_id, n)
),
long AS (
    SELECT churn_flag, n, k.signal,
           coalesce(CASE k.signal WHEN 'transactions' THEN transactions WHEN 'volume' THEN volume WHEN 'active_days' THEN active_days
                    WHEN 'active_cards' THEN active_cards WHEN 'declines' THEN declines ELSE tickets END, 0) AS value
    FROM wide CROSS JOIN (VALUES ('transactions'), ('volume'), ('active_days'), ('active_cards'), ('declines'), ('tickets')) AS k(signal)
),
pairs AS (
    SELECT c.n, c.signal, avg(CASE WHEN c.value < u.value THEN 1.0 WHEN c.value = u.value THEN 0.5 ELSE 0.0 END) AS separation
    FROM long AS c JOIN long AS u ON u.n = c.n AND u.signal = c.signal AND u.churn_flag = 'unchurned'
    WHERE c.churn_flag = 'churned' GROUP BY c.n, c.signal
),
sizes AS (
    SELECT h.n, k.signal, count(*) FILTER (WHERE l.churn_flag = 'churned') AS churned,
           count(*) FILTER (WHERE l.churn_flag = 'unchurned') AS unchurned
    FROM (VALUES (14), (30), (45), (60)) AS h(n)
    CROSS JOIN (VALUES ('transactions'), ('volume'), ('active_days'), ('active_cards'), ('declines'), ('tickets')) AS k(signal)
    LEFT JOIN long AS l ON l.n = h.n AND l.signal = k.signal GROUP BY h.n, k.signal
)
SELECT s.n AS horizon_days, s.signal, s.churned, s.unchurned, p.separation
FROM sizes AS s LEFT JOIN pairs AS p ON p.n = s.n AND p.signal = s.signal
