SELECT event_id, name_key(text_value, first_name, middle_name, last_name) AS name, corp_num,
    sorted_set(list(type_cd)) AS roles,
    min(coalesce(appointment_dt, recognition_dts::DATE)) AS appointment_date,
    bool_and(yes(end_event_id = event_id)) AS ceased
FROM legacy_events JOIN legacy_records USING (corp_num) LEFT JOIN legacy_corporations USING (corp_num)
WHERE filing_type_cd IS NOT NULL AND kind = 'party' AND (start_event_id = event_id OR (start_event_id < event_id
    AND (end_event_id IS NULL OR end_event_id > event_id OR (end_event_id = event_id AND cessation_dt IS NOT NULL))))
GROUP BY event_id, name, corp_num
