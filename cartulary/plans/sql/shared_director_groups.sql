WITH RECURSIVE seats AS (
    SELECT r.business_id, nullif(name, '') AS name, nullif(capitals(replace(postal_code, ' ', '')), '') AS place
    FROM roles_now r LEFT JOIN addresses_now a ON a.id = delivery_address_id
    WHERE role = 'director' AND cessation_date IS NULL AND r.business_id IS NOT NULL
), links AS (SELECT DISTINCT x.business_id AS a, y.business_id AS b FROM seats x JOIN seats y USING (name, place)),
reached AS (
    SELECT business_id, business_id AS other FROM seats
    UNION SELECT business_id, b FROM reached JOIN links ON a = other
)
SELECT business_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY business_id
