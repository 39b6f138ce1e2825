WITH completed AS (FROM filed WHERE status = 'COMPLETED' AND business_id IS NOT NULL),
listed AS (
    SELECT id, 'state' AS kind, NULL AS from_value, filing_type AS to_value FROM completed
    WHERE filing_type IN ('dissolution', 'dissolved', 'voluntaryDissolution', 'voluntaryLiquidation', 'restoration',
        'restorationApplication')
    UNION ALL SELECT id, 'amalgamation', NULL, NULL FROM completed WHERE filing_type = 'amalgamationApplication'
    UNION ALL
    SELECT id, 'name', txt(note, '.fromLegalName'), txt(note, '.toLegalName') FROM (
        SELECT id, list_filter([obj(meta, '.' || filing_type), obj(meta, '.changeOfName')],
                               lambda o: val(o, '.fromLegalName') IS NOT NULL)[1] AS note
        FROM completed WHERE filing_type IN ('alteration', 'correction', 'changeOfName', 'specialResolution'))
            WHERE note IS NOT NULL
    UNION ALL
    SELECT id, 'type', txt(meta, '.alteration.fromLegalType') AS was, txt(meta, '.alteration.toLegalType') AS became
    FROM completed WHERE filing_type = 'alteration' AND was IS DISTINCT FROM became
)
SELECT id AS filing_id, kind, business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY effective_date DESC NULLS LAST, id DESC, kind) AS entry_no,
    to_local(filing_date) AS filed_local, from_value, to_value,
    (SELECT sorted_set(list(name)) FROM roles_now r
     WHERE r.business_id = f.business_id AND role = 'custodian' AND kind = 'state' AND filing_type = 'dissolution')
         AS custodians
FROM listed JOIN filings f USING (id)
