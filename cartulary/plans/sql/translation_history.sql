WITH lists AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY transaction_id, id) AS n
    FROM translation_lists),
listed AS (
    SELECT *, n - row_number() OVER (PARTITION BY business_id, alias ORDER BY n) AS run
    FROM (SELECT *, unnest(names) AS alias FROM lists)
), runs AS (
    SELECT business_id, alias, arg_min(id, n) AS filing_id, min(transaction_id) AS begun, max(n) AS last_n,
        arg_max(body, n) AS last_body
    FROM listed GROUP BY business_id, alias, run
)
SELECT filing_id, alias, r.business_id, begun AS transaction_id, l.transaction_id AS end_transaction_id,
    CASE WHEN l.id IS NULL THEN NULL
         WHEN list_has_any([val(e, '.id') FOR e IN items(last_body, '.nameTranslations')
             IF capitals(txt(e, '.name')) = alias],
                           [val(e, '.id') FOR e IN items(l.body, '.nameTranslations') IF val(e, '.name') IS NOT NULL])
         THEN 'renamed' ELSE 'deleted' END AS ended_by
FROM runs r LEFT JOIN lists l ON l.business_id = r.business_id AND l.n = last_n + 1
