SELECT transaction_id, amount, CAST(row_number() OVER (ORDER BY amount ASC NULLS FIRST, transaction_id) AS INTEGER) AS position
FROM transactions_raw ORDER BY amount ASC NULLS FIRST, transaction_id LIMIT 10
