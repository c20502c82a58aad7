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
SELECT 'cards' AS child_table, 'company_id' AS child_column, card_id AS row_id, company_id AS key_value FROM cards WHERE company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies AS p WHERE p.company_id = cards.company_id)
UNION ALL SELECT 'transactions' AS child_table, 'card_id' AS child_column, transaction_id AS row_id, card_id AS key_value FROM clean_txn WHERE card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards AS p WHERE p.card_id = clean_txn.card_id)
UNION ALL SELECT 'transactions' AS child_table, 'company_id' AS child_column, transaction_id AS row_id, company_id AS key_value FROM clean_txn WHERE company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies AS p WHERE p.company_id = clean_txn.company_id)
UNION ALL SELECT 'tickets' AS child_table, 'company_id' AS child_column, ticket_id AS row_id, company_id AS key_value FROM tickets WHERE company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies AS p WHERE p.company_id = tickets.company_id)
