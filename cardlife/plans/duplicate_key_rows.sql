SELECT * FROM transactions_raw
WHERE transaction_id IN (SELECT transaction_id FROM transactions_raw GROUP BY transaction_id HAVING count(*) > 1)
