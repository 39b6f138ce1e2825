WITH dissolutions AS (
    SELECT *, coalesce(txt(d, '.business.legalType'), '') AS kind, val(body, '.dissolutionType') AS way,
        [p FOR p IN items(body, '.parties')
            IF list_has_any([lower(r) FOR r IN role_types(p)], ['custodian', 'liquidator'])] AS keepers
    FROM legal WHERE transaction_id IS NULL AND k = 'dissolution'
), located AS (
    SELECT *, flatten([[obj(p, '.mailingAddress'), obj(p, '.deliveryAddress')] FOR p IN keepers]) AS places
    FROM dissolutions
), broken AS (
    SELECT id AS filing_id, unnest([
        if(way IS NULL OR (kind IN ('BC', 'BEN', 'CCC', 'ULC', 'SP', 'GP') AND way != 'voluntary')
           OR (kind = 'CP' AND way NOT IN ('voluntary', 'voluntaryLiquidation')), 'dissolution_type', NULL),
        if(kind = 'CP' AND NOT yes(txt(body, '.dissolutionStatementType')
           IN ('197NoAssetsNoLiabilities', '197NoAssetsProvisionsLiabilities')), 'statement_type', NULL),
        if(kind = 'CP' AND (val(body, '.affidavitFileKey') || val(body, '.affidavitFileName')) IS NULL, 'affidavit',
            NULL),
        if(kind = 'CP' AND way = 'voluntary' AND obj(d, '.specialResolution') IS NULL, 'resolution', NULL),
        if(kind NOT IN ('SP', 'GP') AND len(keepers) = 0, 'keeper_missing', NULL),
        if(kind NOT IN ('SP', 'GP') AND list_count(places) < len(places), 'keeper_address', NULL),
        if((kind = 'CP' AND times([resolved(txt(a, '.addressCountry')) FOR a IN places], 'CA') = 0)
           OR (kind IN ('BC', 'BEN', 'CCC', 'ULC') AND times([txt(a, '.addressRegion') FOR a IN places], 'BC') = 0),
           'keeper_location', NULL)]) AS rule
    FROM located
)
FROM broken WHERE rule IS NOT NULL
