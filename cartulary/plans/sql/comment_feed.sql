WITH remarks AS (
    SELECT target, target_id, business_id, unnest(comments) AS c,
        (generate_subscripts(comments, 1) - 1)::INT AS position
    FROM (SELECT 'business' AS target, id AS target_id, id AS business_id, comments FROM businesses
          UNION ALL SELECT 'filing', id, business_id, comments FROM filings)
)
SELECT target, target_id, position, business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY c.created_at DESC NULLS LAST, target, target_id,
        position) AS entry_no,
    c.created_at,
    CASE WHEN NOT (missing(firstname) AND missing(lastname)) THEN trim(concat_ws(' ', firstname, lastname), ' ')
         WHEN username LIKE 'idir%' THEN username[6:] WHEN username LIKE '%idir' THEN username[:-6]
         WHEN username NOT LIKE 'bcsc%' THEN nullif(username, '') END AS author,
    c.comment, missing(c.comment) AS is_empty
FROM remarks LEFT JOIN registry_users ON id = c.staff_id
