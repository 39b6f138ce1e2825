WITH versions AS (
    SELECT 'businesses_version' AS table_name, id, transaction_id, end_transaction_id FROM businesses_version
    UNION ALL SELECT 'party_roles_version', id, transaction_id, end_transaction_id FROM party_roles_version
    UNION ALL SELECT 'addresses_version', id, transaction_id, end_transaction_id FROM addresses_version
), linked AS (
    SELECT *, lead(transaction_id) OVER (PARTITION BY table_name, id ORDER BY transaction_id) AS next_transaction_id
    FROM versions
)
SELECT *, CASE WHEN end_transaction_id IS NULL THEN 'left_open'
WHEN end_transaction_id <= transaction_id THEN 'empty_interval'
               WHEN next_transaction_id IS NULL THEN 'dangling' WHEN end_transaction_id < next_transaction_id THEN 'gap'
               ELSE 'overlap' END AS problem
FROM linked WHERE end_transaction_id IS DISTINCT FROM next_transaction_id
