WITH ranked AS (
    SELECT *, missing(firstname) AND missing(lastname) AS nameless,
        row_number() OVER (PARTITION BY username ORDER BY creation_date DESC NULLS LAST, id DESC) AS age
    FROM registry_users
), directory AS (FROM ranked WHERE NOT nameless AND NOT missing(username)
QUALIFY age = min(age) OVER (PARTITION BY username))
SELECT u.id AS user_id, u.username, if(e.id IS NULL, u.firstname, e.firstname) AS firstname,
    if(e.id IS NULL, u.lastname, e.lastname) AS lastname, if(e.id IS NULL, u.email, e.email) AS email,
    e.id IS NOT NULL AS filled, u.age = 1 AND NOT missing(u.username) AS is_latest
FROM ranked u LEFT JOIN directory e ON e.username = if(u.nameless, u.username, NULL)
