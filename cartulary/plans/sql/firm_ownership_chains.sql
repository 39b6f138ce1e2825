WITH RECURSIVE links AS (
    SELECT DISTINCT business_id AS owned, min(b.id) AS holder FROM roles_now r JOIN businesses b USING (identifier)
    WHERE identifier != '' AND cessation_date IS NULL AND role IN ('proprietor', 'partner')
        AND party_type = 'organization'
    GROUP BY business_id, identifier HAVING owned != holder
), walks AS (
    SELECT owned, holder, [owned, holder] AS visited FROM links
    UNION ALL
    SELECT w.owned, l.holder, visited || [l.holder] FROM walks w JOIN links l ON l.owned = w.holder
    WHERE NOT list_contains(visited, l.holder)
)
SELECT owned AS business_id, holder AS owner_id, (min(len(visited)) - 1)::INT AS distance,
    EXISTS (FROM walks back WHERE back.owned = w.holder AND back.holder = w.owned) AS circular,
    holder NOT IN (SELECT owned FROM links) AS is_ultimate
FROM walks w GROUP BY owned, holder
