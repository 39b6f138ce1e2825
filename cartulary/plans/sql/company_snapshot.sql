WITH offices AS (
    SELECT at_filing, list({'office_type': office_type, 'address_type': address_type, 'street': street, 'city': city}
        ORDER BY id) AS l
    FROM children_at('addresses_version') WHERE office_type IS NOT NULL GROUP BY at_filing
), parties AS (
    SELECT at_filing, list({'role': role, 'name': name} ORDER BY id) AS l
    FROM children_at('role_versions') WHERE cessation_date IS NULL GROUP BY at_filing
), classes AS MATERIALIZED (SELECT * EXCLUDE (body), texts(body, '.shareStructure.shareClasses', '.name') AS names
FROM class_lists),
aliases AS MATERIALIZED (SELECT * EXCLUDE (body) FROM translation_lists),
resolutions AS MATERIALIZED (SELECT business_id, transaction_id FROM legal WHERE k = 'specialResolution')
SELECT f.id AS filing_id, f.business_id, legal_name, legal_type, state, coalesce(o.l, []) AS offices,
    coalesce(p.l, []) AS parties,
    coalesce((SELECT last(names ORDER BY x.transaction_id, x.id) FROM classes x
              WHERE x.business_id = f.business_id AND x.transaction_id <= f.transaction_id), []) AS share_classes,
    coalesce((SELECT last(names ORDER BY x.transaction_id, x.id) FROM aliases x
              WHERE x.business_id = f.business_id AND x.transaction_id <= f.transaction_id), []) AS translations,
    (SELECT count(*) FROM resolutions x
        WHERE x.business_id = f.business_id AND x.transaction_id <= f.transaction_id) AS special_resolutions
FROM filings f LEFT JOIN business_at v ON v.at_filing = f.id
LEFT JOIN offices o ON o.at_filing = f.id LEFT JOIN parties p ON p.at_filing = f.id
WHERE f.transaction_id IS NOT NULL AND f.business_id IS NOT NULL
