SELECT transaction_id, card_id, company_id, transaction_date, amount, currency, merchant_name, category, transaction_type, status, rn FROM (
    SELECT transaction_id, card_id, company_id, transaction_date, amount, currency, merchant_name, category, transaction_type, status, CAST(row_number() OVER (PARTITION BY transaction_id, card_id, company_id, transaction_date, amount, currency, merchant_name, category, transaction_type, status) AS INTEGER) AS rn FROM transactions_raw
) AS t WHERE rn > 1
