SELECT DISTINCT status FROM transactions_raw
