SELECT event_id, corp_num, row_number() OVER (PARTITION BY corp_num ORDER BY event_timestmp NULLS FIRST,
    event_id) AS entry_no,
    type_of_code(filing_type_cd) AS filing_type, event_timestmp::DATE AS filed_on, effective_dt::DATE AS effective_on,
    period_end_dt AS report_date, agm_date
FROM legacy_events JOIN legacy_corporations USING (corp_num)
WHERE filing_type_cd IS NOT NULL AND (corp_type_cd IS DISTINCT FROM 'CP' OR event_timestmp < '2019-03-08')
