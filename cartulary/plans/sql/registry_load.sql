WITH keys AS (
    SELECT 'filings' AS table_name, id::VARCHAR AS key, filing_date AS t FROM filings
    UNION ALL SELECT 'legacy_events', event_id, from_local(event_timestmp) FROM legacy_events
    UNION ALL SELECT 'businesses', id, NULL FROM businesses
    UNION ALL SELECT 'businesses_version', id, NULL FROM businesses_version
    UNION ALL SELECT 'party_roles_version', id, NULL FROM party_roles_version
    UNION ALL SELECT 'addresses_version', id, NULL FROM addresses_version
    UNION ALL SELECT 'registry_users', id, NULL FROM registry_users
    UNION ALL SELECT 'legacy_corporations', corp_num, NULL FROM legacy_corporations
    UNION ALL SELECT 'legacy_records', record_id, NULL FROM legacy_records
)
SELECT table_name, if(table_name IN ('filings', 'legacy_events'), coalesce(strftime(t, '%Y-%m'), 'none'),
    'all') AS period,
    count(*) AS row_count, count(DISTINCT key) AS key_count, min(t) AS first_time, max(t) AS last_time
FROM keys GROUP BY ALL
