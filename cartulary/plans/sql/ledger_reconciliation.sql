WITH bodies AS (SELECT l.*, identifier FROM legal l JOIN businesses b ON b.id = business_id),
settings AS (
    SELECT id, k, 'legal_name' AS field,
        coalesce(val(body, '.nameRequest.legalName'), val(body, '.legalName'), numbered_name(identifier)) AS value
    FROM bodies WHERE coalesce(val(body, '.nameRequest.legalName'), val(body, '.legalName')) IS NOT NULL
        OR (obj(body, '.nameRequest') IS NOT NULL
            AND (k = 'alteration' OR (k = filing_type AND k = 'incorporationApplication')))
    UNION ALL
    SELECT id, k, 'legal_type', CASE WHEN k = 'alteration' THEN val(body, '.business.legalType')
        WHEN k = filing_type AND k IN ('incorporationApplication', 'registration')
            THEN val(body, '.nameRequest.legalType') END AS value
    FROM bodies WHERE value IS NOT NULL
    UNION ALL
    SELECT id, '', 'dissolved', (filing_type != 'restoration')::VARCHAR FROM filings
    WHERE filing_type IN ('dissolution', 'dissolved', 'voluntaryDissolution', 'restoration')
), replayed AS (
    SELECT business_id, field, value, id FROM settings JOIN filings USING (id) WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id, field ORDER BY transaction_id DESC, id DESC, length(k) DESC,
        k DESC) = 1
), stored AS (
    SELECT id AS business_id, unnest(['legal_name', 'legal_type', 'dissolved']) AS field,
        unnest([legal_name, legal_type, (dissolution_date IS NOT NULL)::VARCHAR]) AS stored_value
    FROM businesses
)
SELECT business_id, field, coalesce(value, if(field = 'dissolved', 'false', NULL)) AS ledger_value, stored_value,
    id AS filing_id
FROM stored LEFT JOIN replayed USING (business_id, field)
WHERE ledger_value IS NOT NULL AND ledger_value IS DISTINCT FROM stored_value
