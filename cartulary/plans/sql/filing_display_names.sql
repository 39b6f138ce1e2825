WITH named AS (
    SELECT f.*, coalesce(v.legal_type, b.legal_type) AS kind,
        CASE WHEN filing_type = 'changeOfAddress' THEN 'Address Change'
        WHEN filing_type = 'changeOfDirectors' THEN 'Director Change'
             WHEN filing_type = 'changeOfName' THEN 'Legal Name Change'
             WHEN filing_type = 'dissolution' THEN 'Voluntary Dissolution'
             WHEN filing_type = 'transition' THEN 'Transition Application'
             WHEN filing_type = 'registrarsNotation' THEN 'Registrar''s Notation'
             WHEN filing_type = 'registrarsOrder' THEN 'Registrar''s Order'
             WHEN filing_type = 'incorporationApplication'
                 AND kind = 'BEN' THEN 'BC Benefit Company Incorporation Application'
             WHEN filing_type = 'registration' AND kind = 'SP' THEN 'BC Sole Proprietorship Registration'
             WHEN filing_type = 'registration' AND kind = 'GP' THEN 'BC General Partnership Registration'
             WHEN filing_type = 'changeOfRegistration' AND kind = 'SP' THEN 'Change of Proprietor Registration'
             WHEN filing_type = 'changeOfRegistration' AND kind = 'GP' THEN 'Change of Partnership Registration'
             WHEN filing_type = 'conversion' AND kind IN ('SP', 'GP') THEN 'Record Conversion'
             ELSE upper(filing_type[1]) || regexp_replace(filing_type[2:], '([A-Z])', ' \1', 'g') END
        || coalesce(if(filing_type = 'annualReport', ' (' || whole(meta, '.annualReport.annualReportFilingYear') || ')',
            NULL), '') AS name
    FROM filed f LEFT JOIN business_at v ON at_filing = f.id LEFT JOIN businesses b ON b.id = f.business_id
    WHERE f.business_id IS NOT NULL AND filing_type IS NOT NULL
)
SELECT n.id AS filing_id, kind AS legal_type, concat_ws(' - ', name,
    if(n.filing_type = 'correction' AND NOT missing(n.meta_data),
        (SELECT arg_min(name, id) FROM named WHERE parent_filing_id = n.id), NULL),
    if(n.status = 'COMPLETED' AND p.status = 'COMPLETED', 'Corrected', NULL)) AS display_name
FROM named n LEFT JOIN filings p ON p.id = n.parent_filing_id
