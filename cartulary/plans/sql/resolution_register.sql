WITH bodies AS (FROM legal WHERE transaction_id IS NOT NULL AND business_id IS NOT NULL),
listed AS (
    SELECT id, business_id, transaction_id, -1 AS pos, dated(body, '.resolutionDate') AS resolution_date, body
    FROM bodies WHERE k = 'specialResolution'
    UNION ALL
    SELECT id, business_id, transaction_id, pos, dated(e, ''), NULL
    FROM (SELECT *, unnest(entries(body, '.shareStructure.resolutionDates'), max_depth := 2) FROM bodies
        WHERE k = 'alteration')
)
SELECT id AS filing_id, pos AS position, business_id, transaction_id,
    row_number() OVER (PARTITION BY business_id ORDER BY transaction_id, id, pos) AS resolution_no, resolution_date,
    dated(body, '.signingDate') AS signing_date,
    nullif(name_key(NULL, txt(body, '.signatory.givenName'), NULL, txt(body, '.signatory.familyName')),
        '') AS signatory,
    length(txt(body, '.resolution'))::INT AS text_length
FROM listed
