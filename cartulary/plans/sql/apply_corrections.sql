SELECT c.id AS filing_id, whole(body, '.correctedFilingId') AS original_id,
    CASE WHEN o.id IS NULL THEN 'ERROR' WHEN obj(d, '.incorporationApplication') IS NOT NULL THEN 'COMPLETED'
         ELSE 'PENDING_CORRECTION' END AS new_status,
    to_local(c.filing_date)::DATE AS corrected_on, txt(body, '.comment') AS comment,
    o.id IS NOT NULL AND row_number() OVER (PARTITION BY o.id ORDER BY c.effective_date DESC,
        c.id DESC) = 1 AS is_parent,
    if(o.id IS NULL, NULL, coalesce(len(o.comments), 0) + count(*) OVER (PARTITION BY o.id)) AS original_comments
FROM legal c LEFT JOIN filings o ON o.id = whole(body, '.correctedFilingId') WHERE is_due AND k = 'correction'
