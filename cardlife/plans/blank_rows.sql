SELECT * FROM transactions_raw WHERE amount IS NULL OR amount = ''
