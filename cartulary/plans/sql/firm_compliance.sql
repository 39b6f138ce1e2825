WITH firms AS (SELECT id AS business_id, legal_type FROM businesses WHERE legal_type IN ('SP', 'GP')),
offices AS (FROM addresses_now SEMI JOIN firms USING (business_id) WHERE office_type = 'businessOffice'),
owners AS (FROM roles_now JOIN firms USING (business_id) WHERE role IN ('proprietor', 'partner')),
founding AS (
    FROM filings SEMI JOIN firms USING (business_id)
    WHERE status = 'COMPLETED' AND filing_type IN ('conversion', 'registration')
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY filing_type, filing_date DESC NULLS LAST, id DESC) = 1
), completing AS (
    SELECT f.business_id, name, mailing_address_id FROM founding f
    JOIN roles_now r ON r.filing_id = f.id AND role = 'completing_party'
    QUALIFY r.id = min(r.id) OVER (PARTITION BY f.id)
), checked AS (
    SELECT business_id, 'office_mailing' AS label, max(id) FILTER (address_type = 'mailing') AS id FROM offices
    GROUP BY business_id
    UNION SELECT business_id, 'office_delivery', max(id) FILTER (address_type = 'delivery') FROM offices
    GROUP BY business_id
    UNION SELECT business_id, 'owner_mailing', mailing_address_id FROM owners
    UNION SELECT business_id, 'completing_mailing', mailing_address_id FROM completing
), warnings AS (
    SELECT c.business_id, label || unnest(if(a.id IS NULL, ['_absent'], [
        if(missing(street), '_street', NULL), if(missing(city), '_city', NULL), if(missing(region), '_region', NULL),
        if(missing(country), '_country', NULL), if(missing(postal_code), '_postal_code', NULL)])) AS warning
    FROM checked c LEFT JOIN addresses_now a ON a.id = c.id
    UNION SELECT business_id, 'no_office' FROM firms ANTI JOIN offices USING (business_id)
    UNION SELECT business_id, 'too_few_owners' FROM firms f WHERE if(legal_type = 'SP', 1, 2) > (
        SELECT count(*) FROM owners o
        WHERE o.business_id = f.business_id AND role = if(legal_type = 'SP', 'proprietor', 'partner'))
    UNION SELECT business_id, 'owner_name' FROM owners WHERE name = ''
    UNION SELECT business_id, 'owner_identifier' FROM owners
    WHERE legal_type = 'SP' AND party_type = 'organization' AND missing(identifier)
    UNION SELECT business_id, 'no_completing_party' FROM firms ANTI JOIN completing USING (business_id)
    UNION SELECT business_id, 'completing_name' FROM completing WHERE name = ''
)
FROM warnings WHERE warning IS NOT NULL
