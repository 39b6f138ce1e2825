WITH organizations AS (FROM roles_now WHERE party_type = 'organization'),
matches AS (
    FROM (SELECT o.id AS role_id, 'identifier' AS way, b.id, legal_name
          FROM organizations o JOIN businesses b ON b.identifier = nullif(o.identifier, '')
          UNION ALL
          SELECT o.id, 'name', b.id, legal_name
          FROM organizations o JOIN businesses b ON capitals(legal_name) = nullif(organization_name, '')
              AND dissolution_date IS NULL)
    QUALIFY way = min(way) OVER (PARTITION BY role_id)
)
SELECT o.id AS role_id, coalesce(min(way), 'none') AS matched_by, count(way) AS candidates,
    min(m.id) AS matched_business_id,
    arg_min_null(legal_name, m.id) AS legal_name
FROM organizations o LEFT JOIN matches m ON m.role_id = o.id GROUP BY o.id
