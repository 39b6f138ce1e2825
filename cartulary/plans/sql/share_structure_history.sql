WITH lists AS (
    SELECT *, lead(transaction_id) OVER (PARTITION BY business_id ORDER BY transaction_id, id) AS end_transaction_id
    FROM class_lists
), classes AS (SELECT id, unnest(entries(body, '.shareStructure.shareClasses'), max_depth := 2) FROM lists),
listed AS (
    SELECT id, pos AS class_position, -1 AS series_position, e FROM classes
    UNION ALL SELECT id, pos, unnest(entries(e, '.series'), max_depth := 2) FROM classes
)
SELECT id AS filing_id, class_position, series_position, business_id, transaction_id, end_transaction_id,
    txt(e, '.name') AS name,
    if(flag(e, '.hasMaximumShares'), whole(e, '.maxNumberOfShares'), NULL) AS max_shares,
    if(series_position = -1 AND flag(e, '.hasParValue'), num(e, '.parValue'), NULL) AS par_value,
    if(series_position = -1 AND flag(e, '.hasParValue'), txt(e, '.currency'), NULL) AS currency,
    flag(e, '.hasRightsOrRestrictions') AS special_rights
FROM listed JOIN lists USING (id)
