WITH typed AS (
    SELECT *, val(m, '.email.type') AS email_type, val(m, '.email.option') AS stage,
        CASE WHEN val(m, '.type') = 'registry.names.request' THEN 'name_request'
             WHEN val(m, '.type') = 'registry.affiliation' THEN 'affiliation'
             WHEN val(m, '.type') IS NOT NULL THEN NULL
             WHEN email_type = 'businessNumber' THEN 'business_number'
             WHEN email_type = 'annualReport' AND stage = 'reminder' THEN 'reminder'
             WHEN email_type = 'incorporationApplication' AND stage = 'mras' THEN 'mras' END AS kind,
        whole(m, if(kind = 'mras', '.email.filingId', '.data.filing.header.filingId')) AS filing_id,
        CASE kind WHEN 'name_request' THEN val(m, '.source') || '_' || val(m, '.id')
             WHEN 'affiliation' THEN 'registry.affiliation_' || filing_id
             WHEN 'business_number' THEN 'businessNumber_' || val(m, '.email.identifier')
             WHEN 'mras' THEN 'incorporationApplication_mras_' || filing_id
             WHEN 'reminder'
                 THEN 'annualReport_reminder_' || token(m, '.email.arYear') || '_' || whole(m, '.email.businessId')
        END AS message_key
    FROM deliveries WHERE subject = 'email'
), earliest AS (
    FROM typed WHERE message_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_key ORDER BY received_at, seq) = 1
), founders AS (
    SELECT b.identifier, if(f.status = 'COMPLETED', f.main, NULL) AS main
    FROM businesses b LEFT JOIN filed f ON f.business_id = b.id AND f.filing_date IS NOT NULL
        AND f.filing_type = if(yes(b.legal_type IN ('SP', 'GP')), 'registration', 'incorporationApplication')
    QUALIFY row_number() OVER (
        PARTITION BY b.identifier ORDER BY b.id, f.filing_date DESC, yes(f.status = 'COMPLETED') DESC, f.id DESC) = 1
), addressed AS (
    SELECT message_key, identifier, identifier AS listed_as, []::VARCHAR[] AS named
    FROM earliest JOIN businesses ON kind = 'reminder' AND id = whole(m, '.email.businessId')
    UNION ALL
    SELECT message_key, nr_number, nr_number, []
    FROM earliest JOIN name_requests ON kind = 'name_request' AND nr_number = val(m, '.identifier')
    UNION ALL
    SELECT message_key, identifier, NULL, [val(main, '.contactPoint.email')] || [
        val(p, '.officer.email') FOR p IN items(main, '.parties') IF list_contains(role_types(p), 'Completing Party')]
    FROM earliest JOIN founders ON kind = 'business_number' AND identifier = val(m, '.email.identifier')
    UNION ALL
    SELECT message_key, txt(d, '.business.identifier') AS filed_as,
        if(obj(d, '.incorporationApplication') IS NULL AND NOT starts_with(filed_as, 'CP'), filed_as, NULL),
        [val(d, '.incorporationApplication.contactPoint.email')]
    FROM earliest JOIN filed ON kind IN ('mras', 'affiliation') AND id = filing_id
), listed AS (
    SELECT identifier AS listed_as, nullif(first(email ORDER BY id), '') AS email FROM registry_contacts GROUP BY ALL
)
SELECT message_key, kind, identifier,
    CASE kind WHEN 'reminder' THEN token(m, '.email.arYear') WHEN 'name_request' THEN
        if(yes(val(m, '.data.request.option') IN ('before-expiry', 'expired', 'renewal', 'upgrade', 'refund')),
            val(m, '.data.request.option'), 'receipt') END AS detail,
    sorted_set(list_append(named, email)) AS recipients, received_at AS first_received_at
FROM earliest JOIN addressed USING (message_key) LEFT JOIN listed USING (listed_as)
