WITH pending AS (
    SELECT event_id, corp_num, min(b.id) AS business_id, type_of_code(filing_type_cd) AS filing_type
    FROM legacy_events JOIN legacy_corporations USING (corp_num) JOIN businesses b ON corp_of(identifier) = corp_num
    WHERE filing_type_cd IS NOT NULL AND event_timestmp > '2019-03-08' AND corp_type_cd IN ('CP', 'BC', 'ULC', 'CC')
        AND NOT EXISTS (FROM filings WHERE legacy_event_id = event_id)
    GROUP BY event_id, corp_num, filing_type_cd
), judged AS (
    SELECT *, CASE WHEN bool_or(filing_type IS NULL) OVER earlier THEN 'skipped'
                   WHEN filing_type IS NULL THEN 'failed' ELSE 'loaded' END AS outcome
    FROM pending WINDOW earlier AS (PARTITION BY corp_num ORDER BY event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(min(event_id) FILTER (outcome = 'failed') OVER () - 1, max(event_id) OVER ()) AS new_mark FROM judged
