WITH batch AS (
    SELECT id, row_number() OVER (ORDER BY effective_date, id)
        + greatest(0, (SELECT max(transaction_id) FROM filings),
            (SELECT max(transaction_id) FROM businesses_version)) AS t
    FROM filed WHERE is_due AND business_id IN (SELECT id FROM businesses)
), steps AS (
    SELECT business_id, t, k, [b.legal_name, b.legal_type, b.state] AS stored,
        coalesce(val(body, '.nameRequest.legalName'), val(body, '.legalName')) AS asked,
        CASE WHEN k = 'alteration' AND obj(body, '.nameRequest') IS NOT NULL
                 THEN [coalesce(val(body, '.nameRequest.legalName'), numbered_name(identifier))]
             WHEN k IN ('changeOfName', 'changeOfRegistration', 'conversion', 'incorporationApplication')
                 AND asked IS NOT NULL
                 THEN [asked] END AS new_name,
        if(k = 'alteration', val(body, '.business.legalType'), NULL) AS new_type
    FROM legal JOIN batch USING (id) JOIN businesses b ON b.id = business_id
), states AS (
    SELECT business_id, t, stored,
        [coalesce(last_value(new_name IGNORE NULLS) OVER w, stored)[1],
            coalesce(last_value(new_type IGNORE NULLS) OVER w, stored[2]),
         if(bool_or(k = 'dissolution') OVER w, 'HISTORICAL', stored[3])] AS now_is
    FROM steps WINDOW w AS (PARTITION BY business_id ORDER BY t, length(k), k)
    QUALIFY row_number() OVER (PARTITION BY t ORDER BY length(k) DESC, k DESC) = 1
), added AS (
    FROM states QUALIFY to_json(now_is) != to_json(coalesce(lag(now_is) OVER (PARTITION BY business_id ORDER BY t),
        stored))
)
SELECT id, transaction_id, coalesce(end_transaction_id,
    (SELECT min(t) FROM added WHERE business_id = id)) AS end_transaction_id,
    operation_type, legal_name, legal_type, state
FROM businesses_version
UNION ALL
SELECT business_id, t, lead(t) OVER (PARTITION BY business_id ORDER BY t), 1, now_is[1], now_is[2], now_is[3] FROM added
