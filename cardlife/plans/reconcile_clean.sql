WITH companies AS (
    SELECT DISTINCT company_id, upper(replace(trim(company_name), 'ß', 'SS')) AS company_name, industry,
           company_size, kyb_approval_date, account_manager, plan
    FROM companies_raw
),
cards AS (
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
tickets AS (
    SELECT ticket_id, company_id, ticket_type, priority, status, created_date,
           CASE WHEN regexp_full_match(resolved_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(resolved_date AS DATE) END AS resolved_date,
           agent, TRY_CAST(trim(satisfaction_score) AS DECIMAL(3, 1)) AS satisfaction_score
    FROM (SELECT DISTINCT * FROM support_tickets_raw) AS d
)
SELECT 'companies' AS table_name, r.raw_rows, r.raw_distinct_keys, c.clean_rows, c.clean_distinct_keys, c.empty_text_left, c.clean_rows = r.raw_distinct_keys AS counts_match FROM (SELECT count(*) AS raw_rows, count(DISTINCT company_id) AS raw_distinct_keys FROM companies_raw) AS r, (SELECT count(*) AS clean_rows, count(DISTINCT company_id) AS clean_distinct_keys, CAST(count(*) FILTER (WHERE company_id = '') + count(*) FILTER (WHERE company_name = '') + count(*) FILTER (WHERE industry = '') + count(*) FILTER (WHERE company_size = '') + count(*) FILTER (WHERE account_manager = '') + count(*) FILTER (WHERE plan = '') AS BIGINT) AS empty_text_left FROM companies) AS c
UNION ALL SELECT 'cards' AS table_name, r.raw_rows, r.raw_distinct_keys, c.clean_rows, c.clean_distinct_keys, c.empty_text_left, c.clean_rows = r.raw_distinct_keys AS counts_match FROM (SELECT count(*) AS raw_rows, count(DISTINCT card_id) AS raw_distinct_keys FROM cards_raw) AS r, (SELECT count(*) AS clean_rows, count(DISTINCT card_id) AS clean_distinct_keys, CAST(count(*) FILTER (WHERE card_id = '') + count(*) FILTER (WHERE company_id = '') + count(*) FILTER (WHERE cardholder_name = '') + count(*) FILTER (WHERE card_type = '') + count(*) FILTER (WHERE status = '') AS BIGINT) AS empty_text_left FROM cards) AS c
UNION ALL SELECT 'transactions' AS table_name, r.raw_rows, r.raw_distinct_keys, c.clean_rows, c.clean_distinct_keys, c.empty_text_left, c.clean_rows = r.raw_distinct_keys AS counts_match FROM (SELECT count(*) AS raw_rows, count(DISTINCT transaction_id) AS raw_distinct_keys FROM transactions_raw) AS r, (SELECT count(*) AS clean_rows, count(DISTINCT transaction_id) AS clean_distinct_keys, CAST(count(*) FILTER (WHERE transaction_id = '') + count(*) FILTER (WHERE card_id = '') + count(*) FILTER (WHERE company_id = '') + count(*) FILTER (WHERE currency = '') + count(*) FILTER (WHERE merchant_name = '') + count(*) FILTER (WHERE category = '') + count(*) FILTER (WHERE transaction_type = '') + count(*) FILTER (WHERE status = '') AS BIGINT) AS empty_text_left FROM clean_txn) AS c
UNION ALL SELECT 'tickets' AS table_name, r.raw_rows, r.raw_distinct_keys, c.clean_rows, c.clean_distinct_keys, c.empty_text_left, c.clean_rows = r.raw_distinct_keys AS counts_match FROM (SELECT count(*) AS raw_rows, count(DISTINCT ticket_id) AS raw_distinct_keys FROM support_tickets_raw) AS r, (SELECT count(*) AS clean_rows, count(DISTINCT ticket_id) AS clean_distinct_keys, CAST(count(*) FILTER (WHERE ticket_id = '') + count(*) FILTER (WHERE company_id = '') + count(*) FILTER (WHERE ticket_type = '') + count(*) FILTER (WHERE priority = '') + count(*) FILTER (WHERE status = '') + count(*) FILTER (WHERE agent = '') AS BIGINT) AS empty_text_left FROM tickets) AS c
