WITH changes AS (
    SELECT *, 'started' AS change, start_event_id AS event_id FROM legacy_records
    WHERE kind IN ('office', 'name', 'share_class')
    UNION ALL SELECT *, 'ceased', end_event_id FROM legacy_records
    WHERE kind = 'name' AND type_cd = 'TR' AND end_event_id IS NOT NULL
), offices AS (
    SELECT record_id, coalesce(word(if(missing(a.addr_line_1), a.addr_line_2, a.addr_line_1)), '') AS street,
        coalesce(word(if(missing(a.addr_line_1) OR missing(a.addr_line_2), a.addr_line_3, a.addr_line_2)),
            '') AS street_additional,
        coalesce(word(a.city), '') AS city, resolved(a.country_typ_cd) AS country
    FROM (SELECT record_id, coalesce(delivery_addr, mailing_addr) AS a FROM legacy_records WHERE kind = 'office')
), classes AS (
    SELECT record_id, yes(shares.max_share_ind = 'N') AS has_maximum, shares.share_quantity AS max_shares,
        yes(shares.par_value_ind = 'Y') AS has_par_value
    FROM legacy_records WHERE kind = 'share_class'
)
SELECT record_id, change, corp_num, event_id, kind, type_cd, end_event_id IS NULL AS is_open, text_value AS name,
    offices.* EXCLUDE (record_id), classes.* EXCLUDE (record_id)
FROM changes LEFT JOIN offices USING (record_id) LEFT JOIN classes USING (record_id)
