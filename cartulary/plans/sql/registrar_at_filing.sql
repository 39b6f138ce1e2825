WITH terms AS (
    SELECT *, CASE WHEN effective_date >= '2022-06-01' THEN 4 WHEN effective_date >= '2012-07-13' THEN 3
                   WHEN effective_date >= '2012-06-01' THEN 2 WHEN effective_date >= '1970-01-01' THEN 1 END AS n
    FROM filed
)
SELECT f.id AS filing_id, if(o.id IS NULL, f.n, o.n) AS term,
    if(f.n IS DISTINCT FROM term, f.n, NULL) AS correcting_term
FROM terms f LEFT JOIN terms o
    ON o.id = if(f.filing_type = 'correction', whole(f.d, '.correction.correctedFilingId'), NULL)
WHERE f.status = 'COMPLETED'
