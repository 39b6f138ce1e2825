WITH read AS (
    SELECT *, CASE subject WHEN 'payment' THEN token(m, '.paymentToken.id')
    WHEN 'filer' THEN whole(m, '.filing.id')::VARCHAR
        WHEN 'event' THEN whole(m, '.data.filing.header.filingId')::VARCHAR
        WHEN 'email' THEN coalesce(val(m, '.type'), val(m, '.email.type')) END AS reference
    FROM deliveries
)
SELECT subject, seq, received_at,
    CASE WHEN subject NOT IN ('payment', 'filer', 'event', 'email') THEN 'unknown_subject'
    WHEN m IS NULL THEN 'not_json'
         WHEN reference IS NULL THEN 'incomplete' ELSE 'ok' END AS verdict, reference
FROM read
