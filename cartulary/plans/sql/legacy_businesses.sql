WITH open_records AS (FROM legacy_records WHERE end_event_id IS NULL)
SELECT corp_num, corp_type_cd,
    (SELECT first(text_value ORDER BY type_cd != 'AS', record_id DESC) FROM open_records
     WHERE corp_num = c.corp_num AND kind = 'name' AND type_cd IN ('AS', 'CO', 'NB')) AS legal_name,
    s.type_cd AS state, from_local(recognition_dts) AS founding_date,
    coalesce((SELECT max(period_end_dt) FROM legacy_events
              WHERE corp_num = c.corp_num AND filing_type_cd IN ('OTANN', 'ANNBC')), last_agm_date) AS last_ar_date,
    (SELECT from_local(max(event_timestmp)) FROM legacy_events
     WHERE corp_num = c.corp_num AND event_type_cd IN ('FILE', 'CONVOTHER')) AS last_ledger_at,
    if(corp_type_cd = 'XCP', jurisdiction, 'BC') AS jurisdiction
FROM legacy_corporations c JOIN open_records s USING (corp_num) WHERE s.kind = 'state'
QUALIFY s.record_id = max(s.record_id) OVER (PARTITION BY corp_num)
