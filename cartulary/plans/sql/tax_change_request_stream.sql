WITH named AS (
    SELECT f.*, if(length(tax_id) = 15, tax_id, NULL) AS account FROM filed f JOIN businesses b ON b.id = business_id
    WHERE legal_type IN ('SP', 'GP') AND f.id IN (
        SELECT whole(m, '.data.filing.header.filingId') FROM deliveries WHERE subject = 'event'
            AND regexp_full_match(txt(m, '.type'),
                'registry\.business\.(registration|changeOfRegistration|dissolution)'))
), history AS (SELECT *, lag(name) OVER (PARTITION BY id ORDER BY transaction_id) AS was FROM role_versions),
effects AS (
    SELECT business_id, transaction_id, 'CHANGE_PARTY' AS request_type FROM history
    WHERE operation_type != 2 AND role IN ('proprietor', 'partner')
        AND (operation_type = 0 OR cessation_date IS NOT NULL OR name IS DISTINCT FROM was)
    UNION
    SELECT business_id, end_transaction_id, 'CHANGE_' || upper(address_type) || '_ADDRESS' FROM addresses_version
    WHERE operation_type != 2 AND office_type = 'businessOffice' AND address_type IN ('delivery', 'mailing')
), asked AS (
    SELECT id, 'INFORM_CRA' AS request_type FROM named WHERE filing_type = 'registration'
    UNION SELECT id, 'CHANGE_STATUS' FROM named WHERE filing_type = 'dissolution'
    UNION SELECT id, 'CHANGE_NAME' FROM named
    WHERE filing_type = 'changeOfRegistration' AND val(meta, '.changeOfRegistration.toLegalName') IS NOT NULL
    UNION SELECT id, request_type FROM named JOIN effects USING (business_id, transaction_id)
    WHERE filing_type = 'changeOfRegistration'
)
SELECT id AS filing_id, request_type, business_id, request_type = 'INFORM_CRA' OR account IS NOT NULL AS ready,
    account[1:9] AS business_no, account[10:11] AS program_id, account[12:15] AS reference_no
FROM asked JOIN named USING (id)
