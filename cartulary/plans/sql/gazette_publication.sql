WITH notices AS (
    SELECT f.id AS filing_id, rpad(b.identifier, 10, ' ') AS number, b.legal_name AS name,
        list_position(['dissolved', 'voluntaryLiquidation', 'dissolution'], filing_type) AS code,
        CASE WHEN filing_type IN ('alteration', 'changeOfName') THEN 'CHANGEOFNAME' WHEN code > 0 THEN 'DISSOLUTION'
             WHEN filing_type IN ('incorporationApplication', 'amalgamationApplication') THEN 'INCORPORATION'
             WHEN filing_type = 'restoration' THEN 'RESTORATION' END AS kind,
        if(kind = 'INCORPORATION', b.founding_date, effective_date) AS t,
        (SELECT arg_max_null(v.legal_name, v.transaction_id) FROM businesses_version v
         WHERE v.id = b.id AND v.end_transaction_id = f.transaction_id) AS was,
        (SELECT v.legal_name FROM businesses_version v
            WHERE v.id = b.id AND v.transaction_id = f.transaction_id) AS became
    FROM filings f JOIN businesses b ON b.id = business_id
    WHERE legal_type IN ('CP', 'XCP') AND sent_to_gazette_date IS NULL AND (source = 'NATIVE' OR gazette_queued)
), lines AS (
    SELECT *, if(kind IN ('CHANGEOFNAME', 'INCORPORATION'), upper(strftime(t, '%b %d, %Y')), strftime(t, '%Y%m%d'))
        || ';' || number || ';' || CASE kind
            WHEN 'CHANGEOFNAME' THEN rpad(nullif(was, became), 52, ' ') || '; to ;' || rpad(became, 58, ' ')
            WHEN 'DISSOLUTION' THEN rpad(name, 150, ' ') || ';' || code || repeat(' ', 27)
            WHEN 'INCORPORATION' THEN rpad(name, 150, ' ') || repeat(' ', 59)
            WHEN 'RESTORATION' THEN rpad(name, 112, ' ') END AS line
    FROM notices
)
SELECT filing_id, kind, row_number() OVER (PARTITION BY kind ORDER BY t, filing_id) AS line_no, line
FROM lines WHERE line IS NOT NULL
