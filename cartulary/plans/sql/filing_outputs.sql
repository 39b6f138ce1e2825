WITH owing AS (
    SELECT f.*, coalesce(v.legal_type, b.legal_type) AS kind
    FROM filed f LEFT JOIN business_at v ON at_filing = f.id LEFT JOIN businesses b ON b.id = f.business_id
    WHERE NOT yes(status IN ('DRAFT', 'PENDING') OR paper_only OR filing_type = 'conversion')
), listed AS (
    FROM (SELECT id, filing_type, kind, meta, unnest(texts(meta, '.legalFilings', '')) AS k FROM owing
        WHERE status = 'COMPLETED')
    WHERE NOT missing(k)
), owed AS (
    SELECT id, 'receipt' AS document FROM owing WHERE payment_completion_date IS NOT NULL
    UNION SELECT id, filing_type FROM owing WHERE status = 'PAID' AND filing_type != 'registration'
    UNION SELECT id, unnest([
        if(k = 'changeOfName' AND kind = 'CP' AND filing_type = 'specialResolution', NULL, k),
        if((k IN ('alteration', 'transition', 'incorporationApplication') AND kind IN ('BC', 'BEN'))
           OR (k IN ('changeOfAddress', 'changeOfDirectors', 'changeOfName') AND kind = 'BEN')
           OR (k = 'correction' AND kind IN ('CP', 'BEN')), 'noticeOfArticles', NULL),
        if(k = 'incorporationApplication' AND kind IN ('CP', 'BC', 'BEN')
           AND (filing_type IS DISTINCT FROM 'correction' OR val(meta, '.correction.toLegalName') IS NOT NULL),
           'certificate', NULL),
        if(k = 'incorporationApplication' AND kind = 'CP', 'certifiedRules', NULL),
        if(k = 'incorporationApplication' AND kind = 'CP', 'certifiedMemorandum', NULL),
        if(k = 'dissolution' AND kind IN ('CP', 'BC', 'BEN', 'CC', 'ULC', 'LLC', 'SP', 'GP'),
            'certificateOfDissolution', NULL),
        if(k = 'dissolution' AND kind = 'CP', 'affidavit', NULL),
        if(k = 'changeOfRegistration' AND kind IN ('SP', 'GP'), 'amendedRegistrationStatement', NULL),
        if((filing_type = 'alteration' AND val(meta, '.alteration.toLegalName') IS NOT NULL)
           OR (filing_type = 'specialResolution' AND k = 'changeOfName'), 'certificateOfNameChange', NULL)]) FROM listed
)
SELECT id AS filing_id, document FROM owed WHERE document IS NOT NULL
