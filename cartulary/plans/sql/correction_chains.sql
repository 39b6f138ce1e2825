WITH RECURSIVE links AS (SELECT f.id, p.id AS parent FROM filings f JOIN filings p ON p.id = f.parent_filing_id),
walks AS (
    SELECT id, parent, [id] AS visited FROM links
    UNION ALL
    SELECT w.id, l.parent, visited || [l.id] FROM walks w JOIN links l ON l.id = w.parent
    WHERE NOT list_contains(visited, l.id)
), ends AS (FROM walks WHERE parent NOT IN (SELECT id FROM links))
SELECT l.id AS filing_id, f.id AS final_filing_id, f.status AS final_status, len(visited) AS depth,
    f.id IS NULL AS in_cycle
FROM links l LEFT JOIN ends e ON e.id = l.id LEFT JOIN filings f ON f.id = e.parent
