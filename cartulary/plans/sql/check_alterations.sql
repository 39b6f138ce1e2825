WITH alterations AS (
    SELECT *, val(body, '.nameRequest.nrNumber') AS nr, items(body, '.shareStructure.shareClasses') AS classes
    FROM legal WHERE transaction_id IS NULL AND k = 'alteration'
), broken AS (
    SELECT id AS filing_id, unnest(CASE
        WHEN nr IS NULL THEN [if(yes(txt(d, '.business.legalType') IN ('ULC', 'BC', 'BEN')), NULL, 'legal_type'),
                              if(val(d, '.business.legalName') IS NULL, 'name_missing', NULL)]
        WHEN nr_number IS NULL THEN ['request_unknown']
        ELSE [if(request_type_cd IN ('CCR', 'CCP', 'BEC', 'BECV'), NULL, 'request_type'),
            if(consumable, NULL, 'request_not_consumable'),
              if(val(body, '.nameRequest.legalName') = approved_name, NULL, 'name_mismatch')] END
        || [if(txt(body, '.business.legalType') = 'BEN', NULL, 'target_type'),
            if(len(items(body, '.shareStructure.resolutionDates')) = 0
               AND len([x FOR x IN classes || flatten([items(c, '.series') FOR c IN classes])
                   IF flag(x, '.hasRightsOrRestrictions')]) > 0,
               'resolution_date', NULL)]) AS rule
    FROM alterations LEFT JOIN requests ON nr_number = nr
)
FROM broken WHERE rule IS NOT NULL
