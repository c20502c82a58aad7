WITH cards AS (
    SELECT card_id, company_id, cardholder_name, card_type, issued_date,
           CASE WHEN regexp_full_match(activation_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(activation_date AS DATE) END AS activation_date,
           status, card_limit
    FROM (SELECT DISTINCT * FROM cards_raw) AS d
)
SELECT * FROM cards
