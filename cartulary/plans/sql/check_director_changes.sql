WITH changes AS (
    SELECT l.id, business_id, body, founding_date, timed(d, '.header.effectiveDate') AS t
    FROM legal l JOIN businesses b ON b.id = business_id WHERE transaction_id IS NULL AND k = 'changeOfDirectors'
), last_changes AS (
    SELECT business_id, effective_date FROM filed
    WHERE status = 'COMPLETED' AND (filing_type = 'changeOfDirectors' OR obj(d, '.changeOfDirectors') IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY filing_date DESC NULLS LAST, id DESC) = 1
), broken AS (
    SELECT id AS filing_id, unnest([if(t IS NULL, 'effective_missing', NULL), if(t > clock(), 'effective_future', NULL),
        if(to_local(t)::DATE < to_local(founding_date)::DATE, 'before_founding', NULL),
        if(to_local(t)::DATE < to_local(effective_date)::DATE, 'before_last_change', NULL)]) AS rule, 'header' AS path
    FROM changes LEFT JOIN last_changes USING (business_id)
    UNION ALL
    SELECT id, 'country', 'directors/' || pos || '/' || a
    FROM (SELECT id, unnest(entries(body, '.directors'), max_depth := 2) FROM changes),
    (VALUES ('mailingAddress'), ('deliveryAddress')) t(a)
    WHERE obj(e, '.' || a) IS NOT NULL AND resolved(txt(e, '.' || a || '.addressCountry')) IS NULL
)
FROM broken WHERE rule IS NOT NULL
