WITH alterations AS (
    SELECT id, obj(meta, '.alteration') AS noted, val(d, '.business.legalType') AS old_type,
        val(main, '.business.legalType') AS new_type,
        val(d, '.business.legalName') AS old_name, if(obj(main, '.nameRequest') IS NULL, NULL,
            coalesce(val(main, '.nameRequest.legalName'), numbered_name(val(d, '.business.identifier')))) AS new_name
    FROM filed WHERE status = 'COMPLETED' AND filing_type = 'alteration'
)
SELECT id AS filing_id, if(new_type IS NULL, NULL, old_type) AS from_legal_type,
    if(old_type IS NULL, NULL, new_type) AS to_legal_type,
    if(old_name != new_name, old_name, NULL) AS from_legal_name,
    if(old_name != new_name, new_name, NULL) AS to_legal_name
FROM alterations
WHERE from_legal_type IS DISTINCT FROM txt(noted, '.fromLegalType')
    OR to_legal_type IS DISTINCT FROM txt(noted, '.toLegalType')
    OR from_legal_name IS DISTINCT FROM txt(noted, '.fromLegalName')
        OR to_legal_name IS DISTINCT FROM txt(noted, '.toLegalName')
