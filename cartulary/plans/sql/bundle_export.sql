WITH chosen AS (FROM businesses WHERE legal_type = 'CP'),
ledger AS (FROM filings WHERE business_id IN (SELECT id FROM chosen)),
roles AS (FROM party_roles_version WHERE id IN (
    SELECT id FROM party_roles_version
    WHERE business_id IN (SELECT id FROM chosen) OR filing_id IN (SELECT id FROM ledger)))
SELECT 'businesses' AS table_name, id, 0::BIGINT AS transaction_id, length(legal_name) AS text_length FROM chosen
UNION ALL SELECT 'businesses_version', id, transaction_id, length(legal_name)
FROM businesses_version SEMI JOIN chosen USING (id)
UNION ALL SELECT 'filings', id, 0, length(filing_json) FROM ledger
UNION ALL SELECT 'registry_users', id, 0, length(username) FROM registry_users
WHERE id IN (SELECT submitter_id FROM ledger)
UNION ALL SELECT 'party_roles_version', id, transaction_id, length(last_name) FROM roles
UNION ALL SELECT 'addresses_version', id, transaction_id, length(delivery_instructions) FROM addresses_version
WHERE id IN (SELECT id FROM addresses_version WHERE business_id IN (SELECT id FROM chosen)
             UNION SELECT delivery_address_id FROM roles UNION SELECT mailing_address_id FROM roles)
