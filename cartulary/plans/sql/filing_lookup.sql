WITH asked AS (
    SELECT 'id' AS lookup_by, whole(m, '.filing.id')::VARCHAR AS lookup_key FROM deliveries WHERE subject = 'filer'
    UNION SELECT 'payment', token(m, '.paymentToken.id') FROM deliveries WHERE subject = 'payment'
    UNION SELECT 'temporary', nullif(temp_reg, '') FROM filings
    UNION SELECT unnest(['status', 'incomplete', 'types']), id::VARCHAR FROM businesses
), offered AS (
    SELECT *, unnest(['id', 'payment', 'temporary', 'status', 'incomplete', 'types']) AS lookup_by, unnest([
        id::VARCHAR, payment_id, temp_reg,
        if(status IN ('PAID', 'COMPLETED') AND filing_date >= '2021-07-02', business_id::VARCHAR, NULL),
        if(filing_type = 'annualReport' AND status != 'COMPLETED', business_id::VARCHAR, NULL),
        if(status = 'COMPLETED' AND filing_type IN ('alteration', 'correction', 'changeOfName', 'specialResolution'),
            business_id::VARCHAR, NULL)]) AS lookup_key
    FROM filings
)
SELECT lookup_by, lookup_key,
    if(id IS NULL, 0, row_number() OVER (PARTITION BY lookup_by, lookup_key
        ORDER BY if(lookup_by = 'types', NULL, filing_date) DESC, effective_date DESC, id DESC)) AS match_no,
    id AS filing_id, business_id, filing_type, status, filing_date
FROM asked LEFT JOIN offered USING (lookup_by, lookup_key) WHERE lookup_key IS NOT NULL
