WITH founding AS (
    SELECT *, val(main, '.nameRequest.legalType') AS legal_type,
        CASE WHEN legal_type = 'CP' THEN 'CP' WHEN legal_type IN ('SP', 'GP') THEN 'FM' ELSE 'BC' END AS prefix
    FROM filed WHERE is_due AND business_id IS NULL AND filing_type IN ('incorporationApplication', 'registration')
        AND legal_type IS NOT NULL
), issued AS (
    SELECT identifier[1:2] AS prefix, max(identifier[3:]::BIGINT) AS top FROM businesses
    WHERE regexp_full_match(identifier, '..\d{7}') GROUP BY ALL
)
SELECT id AS filing_id,
    row_number() OVER (ORDER BY effective_date, id) + greatest(0, (SELECT max(id) FROM businesses),
        (SELECT max(id) FROM businesses_version), (SELECT max(business_id) FROM filings)) AS business_id,
    prefix || printf('%07d', greatest(top, MAP {'CP': 1002394, 'FM': 999999, 'BC': 0}[prefix])
                             + row_number() OVER (PARTITION BY prefix ORDER BY effective_date, id)) AS identifier,
    coalesce(val(main, '.nameRequest.legalName'), numbered_name(identifier)) AS legal_name, legal_type,
    'ACTIVE' AS state,
    if(filing_type = 'registration', dated(main, '.startDate')::TIMESTAMPTZ, effective_date) AS founding_date,
    val(main, '.business.naics.naicsCode') AS naics_code
FROM founding LEFT JOIN issued USING (prefix)
