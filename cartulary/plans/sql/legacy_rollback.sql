WITH undone AS (
    FROM legacy_events WHERE filing_type_cd IS NOT NULL AND user_id IN ('SVC_COOP', 'SVC_CORP')
        AND event_timestmp BETWEEN '2022-04-01' AND '2022-07-02'
), affected AS (
    SELECT corp_num, bool_or(filing_type_cd IN ('OTINC', 'BEINC', 'ICORP', 'ICORU', 'ICORC')) AS dropped
    FROM undone WHERE corp_num IS NOT NULL GROUP BY corp_num
), their_events AS (
    SELECT *, dropped OR event_id IN (SELECT event_id FROM undone) AS gone FROM legacy_events
    JOIN affected USING (corp_num)
), their_records AS (
    SELECT *, yes(dropped OR start_event_id IN (SELECT event_id FROM undone)) AS gone,
        end_event_id IN (SELECT event_id FROM undone) AS ended
    FROM legacy_records JOIN affected USING (corp_num)
)
SELECT corp_num, dropped,
    (SELECT count(*) FROM their_events WHERE corp_num = a.corp_num AND gone) AS events_deleted,
    (SELECT count(*) FROM their_records WHERE corp_num = a.corp_num AND gone) AS records_deleted,
    (SELECT count(*) FROM their_records WHERE corp_num = a.corp_num AND ended AND NOT gone) AS records_reopened,
    (SELECT max(period_end_dt) FROM their_events
     WHERE corp_num = a.corp_num AND NOT gone AND filing_type_cd IN ('OTANN', 'ANNBC')) AS last_ar_date
FROM affected a
