WITH ledger AS (FROM filings WHERE business_id IS NOT NULL AND filing_date IS NOT NULL),
kinds AS (SELECT id, k FROM legal UNION SELECT id, filing_type FROM filings WHERE filing_type IS NOT NULL),
summary AS (
    SELECT business_id, k, max(filing_date) FILTER (k = filing_type) AS own_date,
        max(filing_date) FILTER (status = 'COMPLETED') AS carried_date,
        count(*) FILTER (k = filing_type AND status != 'COMPLETED') AS incomplete,
        count(*) FILTER (k = filing_type AND status = 'COMPLETED' AND filing_date >= '2022-01-01')
            AS completed_this_year
    FROM ledger JOIN kinds USING (id) GROUP BY ALL
), completed AS (FROM ledger WHERE status = 'COMPLETED')
SELECT business_id, k AS filing_type,
    (SELECT max(id) FROM completed c
        WHERE c.business_id = s.business_id AND c.filing_type = k AND filing_date = own_date) AS latest_of_type_id,
    (SELECT max(id) FROM completed c
        WHERE c.business_id = s.business_id AND filing_date = carried_date) AS latest_containing_id,
    incomplete, completed_this_year
FROM summary s
