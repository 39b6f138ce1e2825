WITH open_records AS (
    SELECT *, name_key(text_value, first_name, middle_name, last_name) AS name FROM legacy_records
    WHERE end_event_id IS NULL
), pairs AS (
    FROM businesses LEFT JOIN legacy_corporations ON corp_num = corp_of(identifier)
    WHERE legal_type IN ('CP', 'XCP', 'BEN', 'BC', 'ULC', 'CC')
), compared AS (
    SELECT id AS business_id, corp_num, 'type' AS issue, legal_type AS registry_value, corp_type_cd AS legacy_value
    FROM pairs
    UNION ALL
    SELECT id, corp_num, 'name', capitals(trim(legal_name, ' ')),
        (SELECT capitals(trim(arg_max_null(text_value, record_id), ' '))
        FROM open_records WHERE corp_num = p.corp_num AND kind = 'name' AND type_cd IN ('CO', 'NB')) FROM pairs p
    UNION ALL
    SELECT id, corp_num, 'dissolved', (dissolution_date IS NOT NULL)::VARCHAR,
        (SELECT yes(arg_max_null(type_cd, record_id) = 'HDV')
        FROM open_records WHERE corp_num = p.corp_num AND kind = 'state')::VARCHAR FROM pairs p
    UNION ALL
    SELECT id, corp_num, 'directors',
        coalesce((SELECT string_agg(DISTINCT name, '; ' ORDER BY name) FROM roles_now
                  WHERE business_id = p.id AND role = 'director' AND cessation_date IS NULL), ''),
        coalesce((SELECT string_agg(DISTINCT name, '; ' ORDER BY name) FROM open_records
                  WHERE corp_num = p.corp_num AND kind = 'party' AND type_cd = 'DIR'), '') FROM pairs p
)
FROM compared WHERE corp_num IS NOT NULL AND registry_value IS DISTINCT FROM legacy_value
UNION ALL SELECT id, NULL, 'missing_in_legacy', NULL, NULL FROM pairs WHERE corp_num IS NULL
UNION ALL SELECT NULL, corp_num, 'missing_in_registry', NULL, NULL
FROM legacy_corporations ANTI JOIN businesses ON corp_num = corp_of(identifier)
WHERE corp_type_cd IN ('CP', 'XCP', 'BEN', 'BC', 'ULC', 'CC')
