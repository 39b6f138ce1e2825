WITH remarks AS (SELECT id, unnest(comments) AS c, generate_subscripts(comments, 1) AS pos FROM filings)
SELECT f.id AS filing_id,
    CASE WHEN f.status = 'PENDING_CORRECTION' THEN f.status WHEN f.filing_type = 'epoch' THEN 'EPOCH'
         WHEN f.transaction_id IS NOT NULL THEN if(p.status = 'COMPLETED', 'CORRECTED', 'COMPLETED')
         WHEN f.payment_completion_date IS NOT NULL OR f.source = 'LEGACY' THEN 'PAID'
         WHEN NOT missing(f.payment_id) THEN 'PENDING' ELSE 'DRAFT' END AS derived_status,
    yes(f.deletion_locked) OR NOT missing(f.payment_id) OR f.legacy_event_id IS NOT NULL AS locked,
    yes(p.filing_type = 'correction' AND p.status = 'COMPLETED') AS is_corrected,
    yes(p.filing_type = 'correction' AND p.status = 'PENDING_CORRECTION') AS correction_pending,
    (SELECT sorted_set(list(id)) FROM filings WHERE parent_filing_id = f.id) AS affected_filings,
    coalesce((SELECT list(c.comment ORDER BY c.created_at NULLS FIRST, pos) FROM remarks
              WHERE id = f.id AND c.comment IS NOT NULL), []) AS comments
FROM filings f LEFT JOIN filings p ON p.id = f.parent_filing_id
