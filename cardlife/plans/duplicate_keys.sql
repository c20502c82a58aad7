SELECT transaction_id, count(*) AS n FROM transactions_raw
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
