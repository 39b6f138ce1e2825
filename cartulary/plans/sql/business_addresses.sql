WITH held AS (SELECT *, coalesce(office_type, 'business') AS source FROM addresses_now),
chosen AS (
    SELECT b.id AS business_id, sorted_set(list(office_type)) AS office_types,
        CASE WHEN bool_or(source = 'registeredOffice') THEN 'registeredOffice'
        WHEN bool_or(source = 'businessOffice') THEN 'businessOffice'
             WHEN bool_or(source = 'business') THEN 'business' END AS source
    FROM businesses b LEFT JOIN held ON held.business_id = b.id GROUP BY b.id
), newest AS (FROM held QUALIFY id = max(id) OVER (PARTITION BY business_id, source, address_type))
SELECT business_id, source AS address_source, m.street AS mailing_street, m.city AS mailing_city,
    m.postal_code AS mailing_postal_code,
    d.street AS delivery_street, d.city AS delivery_city, d.postal_code AS delivery_postal_code, office_types
FROM chosen LEFT JOIN (FROM newest WHERE address_type = 'mailing') m USING (business_id, source)
LEFT JOIN (FROM newest WHERE address_type = 'delivery') d USING (business_id, source)
