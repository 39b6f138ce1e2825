WITH corrections AS (
    SELECT *, obj(d, '.incorporationApplication') AS a FROM legal WHERE transaction_id IS NULL AND k = 'correction'
), broken AS (
    SELECT c.id AS filing_id, unnest([
        CASE WHEN t.status IS DISTINCT FROM 'COMPLETED' OR p.status = 'COMPLETED' THEN 'target_invalid'
             WHEN t.business_id IS DISTINCT FROM c.business_id THEN 'target_foreign' END,
        if(obj(a, '.shareStructure') IS NOT NULL AND len(items(a, '.shareStructure.shareClasses')) = 0, 'shares_empty',
            NULL),
        if(a IS NOT NULL AND t.id IS NOT NULL AND timed(c.d, '.header.effectiveDate') IS NOT NULL
           AND timed(c.d, '.header.effectiveDate') IS DISTINCT FROM t.effective_date, 'effective_changed', NULL)]
        || if(t.id IS NOT NULL AND val(a,
            '.nameRequest.nrNumber') != coalesce(txt(t.d, '.incorporationApplication.nameRequest.nrNumber'), ''),
              [if(consumable, NULL, 'request_not_consumable'),
                  if(txt(a, '.nameRequest.legalType') = 'BEN', NULL, 'request_type'),
               if(val(a, '.nameRequest.legalName') = approved_name, NULL, 'name_mismatch')], [])) AS rule
    FROM corrections c LEFT JOIN filed t ON t.id = whole(body, '.correctedFilingId')
    LEFT JOIN filings p ON p.id = t.parent_filing_id
    LEFT JOIN requests ON nr_number = val(a, '.nameRequest.nrNumber')
)
FROM broken WHERE rule IS NOT NULL
