WITH parties AS (
    SELECT on_date, business_id, party_id, arg_min(name, id) AS name, sorted_set(list(role)) AS roles,
        arg_min_null(delivery_address_id, id) AS delivery_id, arg_min_null(mailing_address_id, id) AS mailing_id
    FROM roles_now, (VALUES (DATE '2020-12-31'), (DATE '2021-12-31'), (DATE '2022-07-02')) t(on_date)
    WHERE party_id IS NOT NULL AND appointment_date::DATE <= on_date AND NOT yes(cessation_date::DATE <= on_date)
    GROUP BY on_date, business_id, party_id
)
SELECT on_date, p.business_id, party_id, name, roles, d.street AS delivery_street,
    CASE WHEN legal_type = 'CP' AND list_contains(roles, 'director') THEN NULL
         WHEN m.id IS NULL THEN d.street ELSE m.street END AS mailing_street
FROM parties p JOIN businesses b ON b.id = p.business_id
LEFT JOIN addresses_now d ON d.id = delivery_id LEFT JOIN addresses_now m ON m.id = mailing_id
