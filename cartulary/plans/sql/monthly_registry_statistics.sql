WITH moments AS (
    SELECT 'formed' AS section, to_local(founding_date)::DATE AS on_day FROM businesses
    UNION ALL SELECT 'dissolved', to_local(dissolution_date)::DATE FROM businesses
), boards AS (
    SELECT count(*) AS n FROM roles_now
    WHERE role = 'director' AND cessation_date IS NULL AND business_id IS NOT NULL GROUP BY business_id
)
SELECT section, year(on_day)::VARCHAR AS label, count(*) AS total FROM moments WHERE on_day > '2013-07-02' GROUP BY ALL
UNION ALL SELECT 'board_size', '1', count(*) FROM boards WHERE n = 1
UNION ALL SELECT 'board_size', '2-3', count(*) FROM boards WHERE n IN (2, 3)
UNION ALL SELECT 'board_size', '4+', count(*) FROM boards WHERE n > 3
UNION ALL
SELECT 'outside_addresses', 'all', count(*)
FROM roles_now r JOIN businesses b ON b.id = r.business_id
JOIN addresses_now a ON a.id = delivery_address_id OR a.id = mailing_address_id
WHERE role = 'director' AND lower(region) != 'bc'
