WITH parties AS (
    SELECT at_filing, t, party_id, sorted_set(list(role)) AS roles, arg_min(name, id) AS name,
        arg_min_null(delivery_address_id, id) AS delivery_id, arg_min_null(mailing_address_id, id) AS mailing_id
    FROM children_at('role_versions') WHERE party_id IS NOT NULL AND cessation_date IS NULL
    GROUP BY at_filing, t, party_id
), homes AS (
    SELECT t, v.* FROM (SELECT DISTINCT t, unnest([delivery_id, mailing_id]) AS id FROM parties) p
    JOIN addresses_version v ON v.id = p.id AND covers(v, t)
    QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY t, v.id) AND operation_type != 2
)
SELECT at_filing AS filing_id, party_id, name, roles, d.street AS delivery_street,
    d.postal_code AS delivery_postal_code,
    if(m.id IS NULL, d.street, m.street) AS mailing_street,
    if(m.id IS NULL, d.postal_code, m.postal_code) AS mailing_postal_code
FROM parties p LEFT JOIN homes d ON d.t = p.t AND d.id = delivery_id AND NOT missing(d.postal_code)
LEFT JOIN homes m ON m.t = p.t AND m.id = mailing_id
