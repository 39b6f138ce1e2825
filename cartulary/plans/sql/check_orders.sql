WITH rulings AS (
    SELECT id, k, if(is_order(k), body, obj(body, '.courtOrder')) AS o FROM legal
    WHERE transaction_id IS NULL AND o IS NOT NULL
        AND (is_order(k) OR k IN ('alteration', 'dissolution', 'registration', 'changeOfRegistration'))
), broken AS (
    SELECT id AS filing_id, k AS legal_filing,
        unnest([if(val(o, '.effectOfOrder') != 'planOfArrangement', 'effect', NULL)] || CASE
        WHEN k = 'courtOrder' THEN [if(val(o, '.orderDetails') IS NULL, 'details', NULL)]
        WHEN is_order(k) THEN [if(txt(o, '.effectOfOrder') = 'planOfArrangement' AND val(o, '.fileNumber') IS NULL,
            'file_number', NULL)]
        ELSE [if(length(txt(o, '.fileNumber')) BETWEEN 5 AND 20, NULL, 'file_number'),
              if(val(o, '.orderDate') IS NOT NULL AND timed(o, '.orderDate') IS NULL, 'date_format', NULL),
              if(timed(o, '.orderDate') > clock(), 'date_future', NULL)] END) AS rule
    FROM rulings
)
FROM broken WHERE rule IS NOT NULL
