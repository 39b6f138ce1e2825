WITH reports AS (
    SELECT event_id, corp_num, year(period_end_dt)::INT AS report_year,
        row_number() OVER (PARTITION BY corp_num, report_year ORDER BY event_timestmp DESC NULLS LAST,
            event_id DESC) = 1 AS is_latest,
        coalesce((SELECT last(event_id ORDER BY event_timestmp, event_id) FROM legacy_events
                  WHERE corp_num = r.corp_num AND filing_type_cd = 'OTADD' AND event_timestmp <= r.event_timestmp),
                      event_id) AS office_event_id,
        coalesce((SELECT last(event_id ORDER BY event_timestmp, event_id) FROM legacy_events
                  WHERE corp_num = r.corp_num AND filing_type_cd = 'OTCDR' AND event_timestmp <= r.event_timestmp),
                      event_id) AS director_event_id
    FROM legacy_events r WHERE filing_type_cd IN ('OTANN', 'ANNBC') AND corp_num IS NOT NULL
)
SELECT *,
    (SELECT sorted_set(list(record_id)) FROM legacy_records WHERE corp_num = r.corp_num AND kind = 'office'
        AND start_event_id <= office_event_id AND NOT yes(end_event_id <= office_event_id)) AS office_record_ids,
    (SELECT coalesce(list_sort(list(name_key(text_value, first_name, middle_name, last_name))), []) FROM legacy_records
     WHERE corp_num = r.corp_num AND kind = 'party' AND type_cd = 'DIR'
        AND start_event_id <= director_event_id AND NOT yes(end_event_id <= director_event_id)) AS directors
FROM reports r
