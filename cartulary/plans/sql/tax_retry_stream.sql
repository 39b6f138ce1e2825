-- DuckDB has no XML parser, so an acknowledgement is recognised by its outer tags.
WITH attempts AS (
    SELECT f.id AS filing_id, business_id, received_at, reply,
        if(txt(m, '.type') = 'registry.business.registration', 'INFORM_CRA', 'CHANGE_STATUS') AS request_type,
        yes(regexp_full_match(reply, '(<\?xml[^>]*>)?<SBNAcknowledgement>.*</SBNAcknowledgement>')) AS acknowledged,
        row_number() OVER (PARTITION BY f.id, request_type ORDER BY received_at, seq) AS n
    FROM deliveries JOIN filings f ON f.id = whole(m, '.data.filing.header.filingId')
    JOIN businesses b ON b.id = business_id
    WHERE subject = 'event' AND legal_type IN ('SP', 'GP')
        AND txt(m, '.type') IN ('registry.business.registration', 'registry.business.dissolution')
)
SELECT filing_id, request_type, business_id,
    CASE WHEN acknowledged THEN 'acknowledged' WHEN n = 10 THEN 'exhausted' ELSE 'retrying' END AS status,
    (n - 1)::INT AS retry_number, received_at AS last_attempt_at,
    if(acknowledged, nullif(regexp_extract(reply, '<transactionID>(.*?)<', 1), ''), NULL) AS hub_transaction,
    if(acknowledged AND request_type = 'INFORM_CRA', 'GET_BN', NULL) AS next_request
FROM attempts WINDOW request AS (PARTITION BY filing_id, request_type)
QUALIFY n = least(10, max(n) OVER request, min(n) FILTER (acknowledged) OVER request)
