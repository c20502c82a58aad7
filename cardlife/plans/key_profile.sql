SELECT 'companies_raw' AS table_name, count(*) AS rows, count(DISTINCT company_id) AS distinct_keys FROM companies_raw
UNION ALL SELECT 'cards_raw', count(*), count(DISTINCT card_id) FROM cards_raw
UNION ALL SELECT 'transactions_raw', count(*), count(DISTINCT transaction_id) FROM transactions_raw
UNION ALL SELECT 'support_tickets_raw', count(*), count(DISTINCT ticket_id) FROM support_tickets_raw
