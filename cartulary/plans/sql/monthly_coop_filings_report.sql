WITH lines AS (
    SELECT false AS is_total, identifier, legal_name, count(*) AS filings,
        string_agg(filing_type, ', ' ORDER BY completion_date, f.id) AS filing_types
    FROM filings f JOIN businesses b ON b.id = business_id
    WHERE legal_type = 'CP' AND status = 'COMPLETED' AND to_local(completion_date)::DATE BETWEEN '2022-06-02'
        AND '2022-07-01'
    GROUP BY identifier, legal_name
)
FROM lines UNION ALL SELECT true, 'SUM', NULL, sum(filings)::BIGINT, NULL FROM lines
