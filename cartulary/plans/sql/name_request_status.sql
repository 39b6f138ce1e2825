WITH citing AS (SELECT *, val(main, '.nameRequest.nrNumber') AS cited FROM filed),
classes(code, legal_types, actions) AS (VALUES
    ('CR', ['BC'], ['AML', 'NEW', 'NEW_AML']), ('CP', ['CP'], ['AML', 'NEW', 'NEW_AML']),
    ('UL', ['ULC'], ['AML', 'NEW']),
    ('FR', ['GP', 'SP'], ['NEW']), ('CFR', ['GP', 'SP'], ['CHG']), ('BC', ['BEN'], ['NEW']), ('BEC', ['BEN'], ['CHG']),
    ('BECV', ['BEN'], ['CNV']), ('CCR', ['BC'], ['CHG']), ('CCP', ['CP'], ['CHG']))
SELECT nr_number, consumable, approved_name,
    sorted_set(flatten([[t || ':' || a FOR a IN actions] FOR t IN legal_types])) AS classes,
    coalesce((SELECT max(effective_date) + INTERVAL 24 HOUR FROM citing
              WHERE cited = nr_number AND transaction_id IS NULL AND effective_date > expiration_date),
                  expiration_date) AS expires_at,
    consumable AND NOT EXISTS (FROM citing
        WHERE cited = nr_number AND status IN ('PAID', 'COMPLETED')) AS to_incorporate
FROM requests LEFT JOIN classes ON code = request_type_cd
