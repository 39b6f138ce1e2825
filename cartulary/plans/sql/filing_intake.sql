WITH markers AS (FROM filings WHERE status = 'EPOCH' QUALIFY count(*) OVER (PARTITION BY business_id) = 1)
SELECT f.id AS filing_id, f.business_id, val(d, '.header.name') AS submitted_type,
    CASE WHEN submitted_type IS NULL THEN 'unreadable'
         WHEN b.id IS NULL AND submitted_type NOT IN ('incorporationApplication', 'registration') THEN 'no_business'
         WHEN b.admin_freeze THEN 'frozen'
         WHEN b.id IS NOT NULL AND b.state IS DISTINCT FROM 'ACTIVE'
              AND NOT is_order(submitted_type) AND submitted_type != 'restoration' THEN 'inactive'
         WHEN (is_order(submitted_type) OR submitted_type IN ('conversion', 'correction', 'restoration'))
              AND NOT yes(regexp_matches(f.submitter_roles, 'staff|system')) THEN 'staff_only'
         WHEN f.status = 'DRAFT' THEN 'draft'
         WHEN dated(d, '.header.date') < m.filing_date THEN 'pre_epoch'
         WHEN txt(d, '.header.source') = 'LEGACY' AND dated(d, '.header.date') < DATE '2019-03-08' THEN 'historical'
         ELSE 'to_validate' END AS outcome,
    if(outcome = 'pre_epoch' AND txt(d, '.header.source') = 'LEGACY', m.transaction_id, NULL) AS marker_transaction_id
FROM filed f LEFT JOIN businesses b ON b.id = f.business_id LEFT JOIN markers m ON m.business_id = f.business_id
WHERE f.transaction_id IS NULL
