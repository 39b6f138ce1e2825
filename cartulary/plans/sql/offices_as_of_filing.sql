SELECT at_filing AS filing_id, id AS address_id, office_type, address_type, street, street_additional, city, region,
    country, postal_code
FROM children_at('addresses_version') WHERE office_type IS NOT NULL
