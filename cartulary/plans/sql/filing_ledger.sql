SELECT f.id AS filing_id, f.business_id,
    row_number() OVER (PARTITION BY f.business_id ORDER BY f.filing_date DESC NULLS LAST, f.id DESC) AS entry_no,
    (entry_no + 24) // 25 AS page, f.filing_type, f.status,
    CASE WHEN missing(username) OR regexp_matches(f.submitter_roles, 'staff|system') THEN 'Registry Staff'
         ELSE coalesce(nullif(CASE
             WHEN NOT (missing(firstname) AND missing(lastname)) THEN trim(concat_ws(' ', firstname, lastname), ' ')
             WHEN username LIKE 'idir%' THEN username[6:] WHEN username LIKE '%idir' THEN username[:-6] END, ''),
                 username)
    END AS submitter,
    coalesce(len(f.comments), 0) AS comment_count, p.id AS correction_id, p.status AS correction_status,
    yes(f.effective_date > f.payment_completion_date) AS future_effective
FROM filings f LEFT JOIN registry_users u ON u.id = f.submitter_id LEFT JOIN filings p ON p.id = f.parent_filing_id
WHERE f.status IN ('COMPLETED', 'PAID') AND f.business_id IS NOT NULL
