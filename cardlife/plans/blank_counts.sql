SELECT 'companies_raw' AS table_name, 'company_id' AS column_name, count(*) FILTER (WHERE company_id IS NULL OR company_id = '') AS blanks FROM companies_raw
UNION ALL SELECT 'companies_raw' AS table_name, 'company_name' AS column_name, count(*) FILTER (WHERE company_name IS NULL OR company_name = '') AS blanks FROM companies_raw
UNION ALL SELECT 'companies_raw' AS table_name, 'industry' AS column_name, count(*) FILTER (WHERE industry IS NULL OR industry = '') AS blanks FROM companies_raw
UNION ALL SELECT 'companies_raw' AS table_name, 'company_size' AS column_name, count(*) FILTER (WHERE company_size IS NULL OR company_size = '') AS blanks FROM companies_raw
UNION ALL SELECT 'companies_raw' AS table_name, 'account_manager' AS column_name, count(*) FILTER (WHERE account_manager IS NULL OR account_manager = '') AS blanks FROM companies_raw
UNION ALL SELECT 'companies_raw' AS table_name, 'plan' AS column_name, count(*) FILTER (WHERE plan IS NULL OR plan = '') AS blanks FROM companies_raw
UNION ALL SELECT 'cards_raw' AS table_name, 'card_id' AS column_name, count(*) FILTER (WHERE card_id IS NULL OR card_id = '') AS blanks FROM cards_raw
UNION ALL SELECT 'cards_raw' AS table_name, 'company_id' AS column_name, count(*) FILTER (WHERE company_id IS NULL OR company_id = '') AS blanks FROM cards_raw
UNION ALL SELECT 'cards_raw' AS table_name, 'cardholder_name' AS column_name, count(*) FILTER (WHERE cardholder_name IS NULL OR cardholder_name = '') AS blanks FROM cards_raw
UNION ALL SELECT 'cards_raw' AS table_name, 'card_type' AS column_name, count(*) FILTER (WHERE card_type IS NULL OR card_type = '') AS blanks FROM cards_raw
UNION ALL SELECT 'cards_raw' AS table_name, 'activation_date' AS column_name, count(*) FILTER (WHERE activation_date IS NULL OR activation_date = '') AS blanks FROM cards_raw
UNION ALL SELECT 'cards_raw' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL OR status = '') AS blanks FROM cards_raw
UNION ALL SELECT 'transactions_raw' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id = '') AS blanks FROM transactions_raw
UNION ALL SELECT 'transactions_raw' AS table_name, 'card_id' AS column_name, count(*) FILTER (WHERE card_id IS NULL OR card_id = '') AS blanks FROM transactions_raw
UNION ALL SELECT 'transactions_raw' AS table_name, 'company_id' AS column_name, count(*) FILTER (WHERE company_id IS NULL OR company_id = '') AS blanks FROM transactions_raw
UNION ALL SELECT 'transactions_raw' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL OR amount = '') AS blanks FROM transactions_raw
UNION ALL SELECT 'transactions_raw' AS table_name, 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL OR currency = '') AS blanks FROM transactions_raw
UNION ALL SELECT 'transactions_raw' AS table_name, 'merchant_name' AS column_name, count(*) FILTER (WHERE merchant_name IS NULL OR merchant_name = '') AS blanks FROM transactions_raw
UNION ALL SELECT 'transactions_raw' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL OR category = '') AS blanks FROM transactions_raw
UNION ALL SELECT 'transactions_raw' AS table_name, 'transaction_type' AS column_name, count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type = '') AS blanks FROM transactions_raw
UNION ALL SELECT 'transactions_raw' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL OR status = '') AS blanks FROM transactions_raw
UNION ALL SELECT 'support_tickets_raw' AS table_name, 'ticket_id' AS column_name, count(*) FILTER (WHERE ticket_id IS NULL OR ticket_id = '') AS blanks FROM support_tickets_raw
UNION ALL SELECT 'support_tickets_raw' AS table_name, 'company_id' AS column_name, count(*) FILTER (WHERE company_id IS NULL OR company_id = '') AS blanks FROM support_tickets_raw
UNION ALL SELECT 'support_tickets_raw' AS table_name, 'ticket_type' AS column_name, count(*) FILTER (WHERE ticket_type IS NULL OR ticket_type = '') AS blanks FROM support_tickets_raw
UNION ALL SELECT 'support_tickets_raw' AS table_name, 'priority' AS column_name, count(*) FILTER (WHERE priority IS NULL OR priority = '') AS blanks FROM support_tickets_raw
UNION ALL SELECT 'support_tickets_raw' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL OR status = '') AS blanks FROM support_tickets_raw
UNION ALL SELECT 'support_tickets_raw' AS table_name, 'resolved_date' AS column_name, count(*) FILTER (WHERE resolved_date IS NULL OR resolved_date = '') AS blanks FROM support_tickets_raw
UNION ALL SELECT 'support_tickets_raw' AS table_name, 'agent' AS column_name, count(*) FILTER (WHERE agent IS NULL OR agent = '') AS blanks FROM support_tickets_raw
UNION ALL SELECT 'support_tickets_raw' AS table_name, 'satisfaction_score' AS column_name, count(*) FILTER (WHERE satisfaction_score IS NULL OR satisfaction_score = '') AS blanks FROM support_tickets_raw
