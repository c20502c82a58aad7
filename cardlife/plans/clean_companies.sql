WITH companies AS (
    SELECT DISTINCT company_id, upper(replace(trim(company_name), 'ß', 'SS')) AS company_name, industry,
           company_size, kyb_approval_date, account_manager, plan
    FROM companies_raw
)
SELECT * FROM companies
