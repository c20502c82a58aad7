WITH tickets AS (
    SELECT ticket_id, company_id, ticket_type, priority, status, created_date,
           CASE WHEN regexp_full_match(resolved_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(resolved_date AS DATE) END AS resolved_date,
           agent, TRY_CAST(trim(satisfaction_score) AS DECIMAL(3, 1)) AS satisfaction_score
    FROM (SELECT DISTINCT * FROM support_tickets_raw) AS d
)
SELECT * FROM tickets
