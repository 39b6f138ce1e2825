WITH held AS (
    SELECT f.id AS filing_id, f.business_id, f.transaction_id, l.id AS list_id
    FROM filings f JOIN (SELECT * EXCLUDE (body) FROM class_lists) l
        ON l.business_id = f.business_id AND l.transaction_id <= f.transaction_id
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY l.transaction_id DESC, l.id DESC) = 1
), classes AS (
    SELECT id AS list_id, unnest(entries(body, '.shareStructure.shareClasses'), max_depth := 2) FROM class_lists
)
SELECT filing_id, business_id, transaction_id, pos AS class_position, txt(e, '.name') AS name,
    if(flag(e, '.hasMaximumShares'), whole(e, '.maxNumberOfShares'), NULL) AS max_shares,
    flag(e, '.hasRightsOrRestrictions') AS special_rights,
    if(flag(e, '.hasParValue'), num(e, '.parValue'), NULL) AS par_value,
    if(flag(e, '.hasParValue'), txt(e, '.currency'), NULL) AS currency,
    [{'series_position': s.pos, 'name': txt(s.e, '.name'),
      'max_shares': if(flag(s.e, '.hasMaximumShares'), whole(s.e, '.maxNumberOfShares'), NULL),
      'special_rights': flag(s.e, '.hasRightsOrRestrictions')} FOR s IN entries(classes.e, '.series')] AS series
FROM held JOIN classes USING (list_id)
