WITH chosen AS (FROM businesses WHERE state = 'HISTORICAL'),
ledger AS (FROM filings WHERE business_id IN (SELECT id FROM chosen)),
roles AS (FROM party_roles_version WHERE id IN (
    SELECT id FROM party_roles_version
    WHERE business_id IN (SELECT id FROM chosen) OR filing_id IN (SELECT id FROM ledger))),
deleted AS (
    SELECT 'businesses' AS table_name, id FROM chosen
    UNION ALL SELECT 'businesses_version', id FROM businesses_version SEMI JOIN chosen USING (id)
    UNION ALL SELECT 'filings', id FROM ledger
    UNION ALL SELECT 'party_roles_version', id FROM roles
    UNION ALL SELECT 'addresses_version', id FROM addresses_version
    WHERE id IN (SELECT id FROM addresses_version WHERE business_id IN (SELECT id FROM chosen)
                 UNION SELECT delivery_address_id FROM roles UNION SELECT mailing_address_id FROM roles)
)
SELECT table_name, id, count(*) AS rows_deleted FROM deleted GROUP BY ALL
