WITH bodies AS (
    SELECT id, business_id, k, row_number() OVER (ORDER BY effective_date, id, length(k), k) AS n,
        if(k = 'dissolution', json_object('custodialOffice', obj(body, '.custodialOffice')),
            obj(body, '.offices')) AS offices
    FROM legal WHERE is_due AND business_id IS NOT NULL
        AND k IN ('changeOfAddress', 'changeOfRegistration', 'transition', 'conversion', 'dissolution')
), written AS (
    SELECT *, obj(offices, '."' || office_type || '".' || address_type || 'Address') AS a
    FROM (SELECT *, unnest(json_keys(offices)) AS office_type FROM bodies),
    (VALUES ('mailing'), ('delivery')) t(address_type)
    WHERE a IS NOT NULL
), every_value AS (
    SELECT business_id, office_type, address_type, street, city, region, postal_code, country,
        NULL::BIGINT AS filing_id, 0 AS n, id
    FROM addresses_now WHERE business_id IS NOT NULL AND office_type IS NOT NULL AND address_type IS NOT NULL
    UNION ALL
    SELECT business_id, office_type, address_type, txt(a, '.streetAddress'), txt(a, '.addressCity'),
        txt(a, '.addressRegion'),
        txt(a, '.postalCode'), resolved(txt(a, '.addressCountry')), id, n, id
    FROM written
)
SELECT * EXCLUDE (n, id) FROM every_value v
WHERE NOT EXISTS (FROM written w
    WHERE w.business_id = v.business_id AND k IN ('transition', 'conversion') AND w.n > v.n)
QUALIFY row_number() OVER (PARTITION BY business_id, office_type, address_type ORDER BY n DESC, id DESC) = 1
