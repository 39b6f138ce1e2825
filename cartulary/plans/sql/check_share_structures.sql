WITH classes AS (
    SELECT id, k, unnest(entries(body, '.shareStructure.shareClasses'), max_depth := 2) FROM legal
    WHERE transaction_id IS NULL AND k IN ('incorporationApplication', 'alteration')
), listed AS (
    SELECT id, k, e AS class, pos AS c, -1 AS s, e FROM classes
    UNION ALL SELECT id, k, e, pos, unnest(entries(e, '.series'), max_depth := 2) FROM classes
), counted AS (
    SELECT *, count(val(e, '.name')) OVER (PARTITION BY id, k, val(e, '.name') ORDER BY c, s) AS uses,
        nullif(whole(e, '.maxNumberOfShares'), 0) AS most
    FROM listed
), broken AS (
    SELECT id AS filing_id, k AS legal_filing, c AS class_position, s AS series_position, unnest([
        if(uses > 1, 'name_repeated', NULL),
        if(flag(e, '.hasMaximumShares') AND most IS NULL, 'maximum_missing', NULL),
        if(s = -1 AND flag(e, '.hasParValue') AND nullif(num(e, '.parValue'), 0) IS NULL, 'par_value_missing', NULL),
        if(s = -1 AND flag(e, '.hasParValue') AND val(e, '.currency') IS NULL, 'currency_missing', NULL),
        if(flag(e, '.hasMaximumShares') AND flag(class, '.hasMaximumShares')
           AND most > nullif(whole(class, '.maxNumberOfShares'), 0), 'series_exceeds_class', NULL)]) AS rule
    FROM counted
)
FROM broken WHERE rule IS NOT NULL
