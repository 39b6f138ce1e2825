WITH announced AS (
    SELECT whole(m, '.filing.id') AS filing_id, count(*) AS deliveries FROM deliveries
    WHERE subject = 'filer' AND filing_id IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT announced.*, business_id, effective_date,
        yes(business_id IS NULL AND filing_type IN ('incorporationApplication', 'registration')
            AND val(main, '.nameRequest.legalType') IS NOT NULL) AS founds,
        CASE WHEN id IS NULL THEN 'unknown' WHEN transaction_id IS NOT NULL THEN 'already_applied'
             WHEN id NOT IN (SELECT id FROM legal) THEN 'empty'
             WHEN NOT founds AND NOT yes(business_id IN (SELECT id FROM businesses)) THEN 'no_business'
             ELSE 'applied' END AS outcome
    FROM announced LEFT JOIN filed ON id = filing_id
), effects AS (
    SELECT business_id AS id, bool_or(k = 'dissolution') AS dissolved,
        count(*) FILTER (k = 'annualReport' AND dated(body, '.annualReportDate') IS NOT NULL) AS reports
    FROM legal WHERE legal.id IN (SELECT filing_id FROM judged WHERE outcome = 'applied') GROUP BY business_id
)
SELECT filing_id, deliveries, outcome, business_id,
    if(reports > 0, coalesce(last_ar_year, year(founding_date)) + reports, last_ar_year)::INT AS last_ar_year,
    if(dissolved, 'HISTORICAL', if(founds AND outcome = 'applied', 'ACTIVE', state)) AS state,
    if(outcome = 'applied', row_number() OVER (PARTITION BY outcome ORDER BY effective_date NULLS FIRST, filing_id),
        NULL)
        + greatest(0, (SELECT max(transaction_id) FROM filings),
            (SELECT max(transaction_id) FROM businesses_version), (SELECT max(transaction_id) FROM addresses_version),
            (SELECT max(transaction_id) FROM party_roles_version)) AS transaction_id,
    if(founds AND outcome = 'applied',
        row_number() OVER (PARTITION BY outcome, founds ORDER BY effective_date NULLS FIRST, filing_id), NULL)
        + greatest(0, (SELECT max(id) FROM businesses), (SELECT max(id) FROM businesses_version),
            (SELECT max(business_id) FROM filings)) AS created_business_id
FROM judged LEFT JOIN (businesses JOIN effects USING (id)) ON id = business_id AND outcome = 'applied'
