SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS period_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) >= CAST(date_trunc('month', transaction_date) + INTERVAL 1 MONTH AS DATE)) AS late_rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) >= CAST(date_trunc('month', transaction_date) + INTERVAL 1 MONTH AS DATE)) / count(*) AS late_share,
       CAST(max(CAST(ingested_at AS DATE) - transaction_date) AS INTEGER) AS max_delay_days
FROM transactions_raw WHERE transaction_date IS NOT NULL GROUP BY 1
