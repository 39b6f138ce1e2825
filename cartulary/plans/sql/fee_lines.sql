WITH billed AS (
    SELECT l.*, if(filing_type IN ('incorporationApplication', 'registration'), txt(main, '.nameRequest.legalType'),
        legal_type) AS kind,
        len(list_filter(flatten([texts(e, '.actions', '') FOR e IN items(body, '.directors')]),
                        lambda a: a NOT IN ('', 'nameChanged', 'addressChanged'))) = 0 AS free,
        NOT is_order(k) AND k != 'incorporationApplication' AS optional
    FROM legal l LEFT JOIN businesses b ON b.id = business_id
    WHERE transaction_id IS NULL AND CASE WHEN obj(d, '.correction') IS NOT NULL THEN k = 'correction'
                                          WHEN is_order(filing_type) THEN k = filing_type ELSE NOT is_order(k) END
)
SELECT id AS filing_id, k AS legal_filing,
    CASE WHEN is_order(k) THEN 'NOFEE'
         WHEN k = 'dissolution' AND kind IN ('CP', 'BC', 'BEN', 'ULC', 'CC', 'SP', 'GP', 'LLC') THEN 'DIS_VOL'
         WHEN k = 'incorporationApplication' AND kind IN ('BC', 'BEN', 'ULC', 'CC') THEN 'BCINC'
         WHEN k IN ('alteration', 'transition') AND kind IN ('BC', 'BEN') THEN upper(k[:5])
         WHEN kind = 'CP' THEN MAP {'annualReport': 'OTANN', 'changeOfAddress': 'OTADD',
             'changeOfDirectors': if(free, 'OTFDR', 'OTCDR'),
             'correction': 'CRCTN', 'affidavit': 'AFDVT', 'specialResolution': 'SPRLN',
             'incorporationApplication': 'OTINC'}[k]
         WHEN kind = 'BEN' THEN MAP {'annualReport': 'BCANN', 'changeOfAddress': 'BCADD',
             'changeOfDirectors': if(free, 'BCFDR', 'BCCDR'), 'correction': 'CRCTN'}[k]
         WHEN kind IN ('SP', 'GP') THEN MAP {'registration': 'FRREG', 'conversion': 'FMCONV',
             'changeOfRegistration': 'FMCHANGE'}[k]
    END AS fee_code,
    optional AND flag(d, '.header.priority')
        AND NOT yes(filing_type = 'annualReport' AND k IN ('changeOfAddress', 'changeOfDirectors')) AS priority,
    optional AND flag(d, '.header.waiveFees') AS waive_fees
FROM billed WHERE fee_code IS NOT NULL
