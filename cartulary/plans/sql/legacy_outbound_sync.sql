WITH coded AS (
    SELECT l.id, k, business_id, filing_date, corp_of(identifier) AS corp_num,
        if(legal_type = 'CP', 'SVC_COOP', 'SVC_CORP') AS user_id,
        CASE WHEN legal_type = 'CP' THEN MAP {
                 'annualReport': 'OTANN', 'changeOfAddress': 'OTADD', 'changeOfDirectors': 'OTCDR',
                 'changeOfName': 'OTNCN',
                 'incorporationApplication': 'OTINC', 'specialResolution': 'OTSPE', 'dissolution': 'OTVDS'}[k]
             WHEN NOT yes(legal_type IN ('BEN', 'BC', 'ULC', 'CC')) THEN NULL
             WHEN k = 'incorporationApplication'
                 THEN MAP {'BEN': 'BEINC', 'BC': 'ICORP', 'ULC': 'ICORU', 'CC': 'ICORC'}[legal_type]
             WHEN k = 'alteration' THEN if(legal_type = 'BEN', 'NOALR', 'NOALA')
             WHEN k = 'correction' AND legal_type = 'BEN' THEN 'CRBIN'
             WHEN legal_type = 'BC' AND (is_order(k) OR k = 'transition') THEN
                 MAP {'transition': 'TRANS', 'courtOrder': 'COURT', 'registrarsNotation': 'REGSN',
                     'registrarsOrder': 'REGSO'}[k]
             ELSE MAP {'annualReport': 'ANNBC', 'changeOfAddress': 'NOCAD', 'changeOfDirectors': 'NOCDR',
                 'dissolution': 'ADVD2'}[k]
        END AS code
    FROM legal l JOIN businesses b ON b.id = business_id
    WHERE status = 'COMPLETED' AND effective_date IS NOT NULL AND legacy_event_id IS NULL
        AND filing_type IS DISTINCT FROM 'epoch'
        AND (filing_type IS DISTINCT FROM 'correction' OR (legal_type IS DISTINCT FROM 'CP'
             AND whole(d, '.correction.correctedFilingId') IN (SELECT id FROM filings
                 WHERE legacy_event_id IS NOT NULL)))
), judged AS (
    SELECT *, CASE WHEN bool_or(code IS NULL) OVER earlier THEN 'skipped'
                   WHEN bool_or(code IS NULL) OVER (PARTITION BY id) THEN 'failed' ELSE 'sent' END AS outcome
    FROM coded
    WINDOW earlier AS (PARTITION BY business_id ORDER BY filing_date NULLS FIRST, id
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id AS filing_id, k AS legal_filing, business_id, corp_num, code, user_id, outcome,
    if(outcome = 'sent', row_number() OVER (PARTITION BY outcome ORDER BY filing_date NULLS FIRST, id, length(k), k),
        NULL)
        + greatest(0, (SELECT max(event_id) FROM legacy_events), (SELECT max(legacy_event_id) FROM filings)) AS event_id
FROM judged
