WITH tickets AS (
    SELECT ticket_id, company_id, ticket_type, priority, status, created_date,
           CASE WHEN regexp_full_match(resolved_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(resolved_date AS DATE) END AS resolved_date,
           agent, TRY_CAST(trim(satisfaction_score) AS DECIMAL(3, 1)) AS satisfaction_score
    FROM (SELECT DISTINCT * FROM support_tickets_raw) AS d
),
report AS (
    SELECT ticket_id, company_id, ticket_type, priority, status, created_date, resolved_date,
           CAST(resolved_date - created_date AS INTEGER) AS resolution_days, agent, satisfaction_score
    FROM tickets
    WHERE resolved_date IS NULL OR resolved_date <= DATE '2024-06-30'
)
SELECT CAST(date_trunc('month', created_date) AS DATE) AS period_date, count(*) AS tickets,
       count(resolved_date) AS with_resolution, count(*) - count(resolved_date) AS without_resolution,
       avg(CAST(resolution_days AS DOUBLE)) AS avg_resolution_days,
       avg(CAST(satisfaction_score AS DOUBLE)) AS avg_satisfaction
FROM report GROUP BY 1
