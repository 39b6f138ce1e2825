WITH keyed AS (
    SELECT *, val(m, '.type') AS outer_type, val(m, '.email.type') AS inner_type,
        CASE WHEN outer_type = 'registry.names.request' THEN val(m, '.source') || '_' || val(m, '.id')
             WHEN outer_type = 'registry.affiliation' THEN outer_type || '_' || whole(m, '.data.filing.header.filingId')
             WHEN outer_type IS NOT NULL THEN NULL
             WHEN inner_type = 'businessNumber' THEN inner_type || '_' || val(m, '.email.identifier')
             WHEN inner_type = 'annualReport' AND val(m, '.email.option') = 'reminder'
                 THEN 'annualReport_reminder_' || token(m, '.email.arYear') || '_' || whole(m, '.email.businessId')
             WHEN inner_type IN ('alteration', 'annualReport', 'changeOfAddress', 'changeOfDirectors',
                 'changeOfRegistration',
                                 'correction', 'dissolution', 'incorporationApplication', 'registration')
                 THEN inner_type || '_' || val(m, '.email.option') || '_' || whole(m,
                     '.email.filingId') END AS message_key
    FROM deliveries WHERE subject = 'email'
), judged AS (
    SELECT *, yes(bool_or(reply IS NULL) OVER (PARTITION BY message_key ORDER BY received_at, seq
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS done
    FROM keyed WHERE message_key IS NOT NULL
)
SELECT message_key, if(bool_or(reply IS NULL), 'COMPLETE', 'FAILED') AS status,
    count(*) FILTER (NOT done) AS attempts, count(*) FILTER (done) AS skipped,
    last(left(reply, 1000) ORDER BY received_at, seq) FILTER (NOT done AND reply IS NOT NULL) AS last_error,
    min(received_at) FILTER (reply IS NULL) AS completed_at
FROM judged GROUP BY message_key
