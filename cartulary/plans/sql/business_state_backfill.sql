SELECT id AS business_id, identifier, CASE WHEN dissolution_date IS NULL THEN 'ACTIVE' WHEN EXISTS (
    FROM filed WHERE filed.business_id = b.id AND (filing_type = 'voluntaryDissolution' OR (filing_type = 'dissolution'
        AND (main IS NULL OR txt(main, '.dissolutionType') IN ('voluntary', 'administrative')))))
            THEN 'HISTORICAL' END AS new_state
FROM businesses b WHERE state IS NULL
