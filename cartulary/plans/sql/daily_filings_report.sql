WITH listed AS (
    SELECT f.*, identifier, legal_name, username,
        CASE WHEN filing_type = 'incorporationApplication' THEN 'incorporations'
             WHEN filing_type = 'alteration' AND legal_type = 'BEN' THEN 'benefit_alterations'
             WHEN filing_type = 'alteration' AND legal_type = 'BC' THEN 'company_alterations' END AS section
    FROM filings f JOIN businesses b ON b.id = business_id JOIN registry_users u ON u.id = submitter_id
    WHERE to_local(filing_date)::DATE = DATE '2022-07-01' AND section IS NOT NULL
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY filing_date, id) AS line_no, id AS filing_id,
    identifier,
    legal_name, username, status, to_local(filing_date) AS filed_local, to_local(effective_date) AS effective_local
FROM listed
UNION ALL BY NAME
SELECT 'benefit_total' AS section, 1 AS line_no, count(*) AS total FROM businesses WHERE legal_type = 'BEN'
