WITH cited AS (SELECT *, val(body, '.nameRequest.nrNumber') AS nr FROM legal WHERE nr IS NOT NULL)
SELECT id AS filing_id, k AS legal_filing, nr AS nr_number, business_id, r.state AS request_state,
    r.nr_number IS NOT NULL AND r.state IS DISTINCT FROM 'CONSUMED' AS needs_update
FROM cited c LEFT JOIN name_requests r ON r.nr_number = nr
WHERE transaction_id IS NOT NULL
    AND k IN ('incorporationApplication', 'registration', 'alteration', 'conversion', 'changeOfName',
        'changeOfRegistration')
    AND NOT EXISTS (FROM cited o WHERE c.filing_type = 'correction'
        AND o.id = whole(c.d, '.correction.correctedFilingId')
                        AND o.k = c.k AND o.nr = c.nr)
