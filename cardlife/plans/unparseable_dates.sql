SELECT 'cards_raw' AS source_table, card_id AS row_id, activation_date AS value FROM cards_raw
WHERE activation_date <> '' AND NOT coalesce(regexp_full_match(activation_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND TRY_CAST(activation_date AS DATE) IS NOT NULL, false)
UNION ALL
SELECT 'support_tickets_raw', ticket_id, resolved_date FROM support_tickets_raw
WHERE resolved_date <> '' AND NOT coalesce(regexp_full_match(resolved_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND TRY_CAST(resolved_date AS DATE) IS NOT NULL, false)
