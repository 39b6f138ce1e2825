WITH offices AS (SELECT id, k, body, unnest(json_keys(obj(body, '.offices'))) AS office_type FROM legal
    WHERE transaction_id IS NULL),
checked AS (
    SELECT *, obj(body, '.offices."' || office_type || '".' || address_key) AS a
    FROM offices, (VALUES ('mailingAddress'), ('deliveryAddress')) t(address_key)
    WHERE a IS NOT NULL AND (k IN ('changeOfAddress', 'incorporationApplication')
        OR (k IN ('registration', 'changeOfRegistration') AND office_type = 'businessOffice'
            AND address_key = 'deliveryAddress'))
)
SELECT id AS filing_id, k AS legal_filing, office_type, address_key, 'region' AS rule
FROM checked WHERE txt(a, '.addressRegion') IS DISTINCT FROM 'BC'
UNION ALL
SELECT id, k, office_type, address_key, 'country' FROM checked
WHERE resolved(txt(a, '.addressCountry')) IS DISTINCT FROM 'CA'
