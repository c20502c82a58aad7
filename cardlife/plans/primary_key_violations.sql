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
SELECT 'companies' AS table_name, company_id AS key_value, count(*) AS n FROM companies GROUP BY company_id HAVING company_id IS NULL OR count(*) > 1
UNION ALL SELECT 'cards' AS table_name, card_id AS key_value, count(*) AS n FROM cards GROUP BY card_id HAVING card_id IS NULL OR count(*) > 1
UNION ALL SELECT 'transactions' AS table_name, transaction_id AS key_value, count(*) AS n FROM clean_txn GROUP BY transaction_id HAVING transaction_id IS NULL OR count(*) > 1
UNION ALL SELECT 'tickets' AS table_name, ticket_id AS key_value, count(*) AS n FROM tickets GROUP BY ticket_id HAVING ticket_id IS NULL OR count(*) > 1
