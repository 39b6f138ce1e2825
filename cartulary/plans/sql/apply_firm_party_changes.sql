WITH lists AS (
    SELECT id, business_id, main, row_number() OVER (ORDER BY effective_date, id) AS n,
        [whole(p, '.officer.id') FOR p IN items(main, '.parties')] AS ids
    FROM filed WHERE is_due AND business_id IS NOT NULL AND filing_type IN ('changeOfRegistration', 'conversion')
        AND len(ids) > 0
), listed AS (
    SELECT *, whole(e, '.officer.id') AS party_id, officer_key(e) AS name,
        lower(list_filter(role_types(e), lambda r: r IN ('Proprietor', 'Partner'))[1]) AS role
    FROM (SELECT id, business_id, n, unnest(entries(main, '.parties'), max_depth := 2) FROM lists)
)
SELECT 'role:' || r.id AS origin, business_id, party_id, role,
    coalesce((SELECT last(l.name ORDER BY n, pos) FROM listed l
        WHERE l.business_id = r.business_id AND l.party_id = r.party_id), r.name) AS name,
    (SELECT arg_min(l.id, n) FROM lists l
        WHERE l.business_id = r.business_id AND NOT yes(list_contains(ids, r.party_id))) AS ceased_by
FROM roles_now r WHERE cessation_date IS NULL AND business_id IS NOT NULL AND role IN ('proprietor', 'partner')
UNION ALL
SELECT 'filing:' || id || ':' || pos, business_id, NULL, role, name,
    (SELECT arg_min(l.id, l.n) FROM lists l WHERE l.business_id = a.business_id AND l.n > a.n)
FROM listed a WHERE party_id IS NULL AND role IS NOT NULL
