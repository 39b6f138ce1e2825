WITH notices AS (
    SELECT whole(m, '.email.filingId') AS filing_id, txt(m, '.email.type') AS notice_type,
        txt(m, '.email.option') AS stage,
        min(received_at) AS first_received_at
    FROM deliveries WHERE subject = 'email' AND stage IN ('PAID', 'COMPLETED') GROUP BY ALL
), rules AS (
    FROM (VALUES ('incorporationApplication', ['PAID'], true, ['Completing Party']),
                 ('incorporationApplication', ['COMPLETED'], true, []),
                 ('registration', ['PAID'], false, ['Completing Party']),
                 ('registration', ['COMPLETED'], true, ['Completing Party', 'Proprietor', 'Partner']),
                 ('changeOfRegistration', ['PAID', 'COMPLETED'], true, ['Completing Party', 'Proprietor', 'Partner']),
                 ('alteration', ['PAID', 'COMPLETED'], true, []),
                 ('correction', ['PAID', 'COMPLETED'], true, []),
                 ('dissolution', ['PAID', 'COMPLETED'], false, ['Custodian']),
                 ('annualReport', ['PAID'], false, []),
                 ('changeOfAddress', ['PAID', 'COMPLETED'], false, []),
                 ('changeOfDirectors', ['PAID', 'COMPLETED'], false, [])) t(notice_type, stages, contact, holders)
), addressed AS (
    SELECT *, obj(d, '.' || if(notice_type = 'correction', 'incorporationApplication', notice_type)) AS body
    FROM notices JOIN rules USING (notice_type) JOIN filed f ON f.id = filing_id
    LEFT JOIN registry_users u ON u.id = submitter_id
    WHERE list_contains(stages, stage)
)
SELECT filing_id, notice_type, stage, sorted_set(
    [val(p, '.officer.email') FOR p IN items(body, '.parties') IF list_has_any(role_types(p), holders)]
    || [if(contact, val(body, '.contactPoint.email'), NULL),
        if(notice_type = 'dissolution' AND NOT yes(contains(submitter_roles, 'staff')), nullif(email, ''), NULL)])
            AS recipients,
    first_received_at
FROM addressed
