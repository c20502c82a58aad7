SELECT transaction_type, count(transaction_type) AS n FROM transactions_raw GROUP BY transaction_type
