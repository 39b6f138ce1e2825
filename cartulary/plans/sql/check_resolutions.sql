WITH resolutions AS (
    SELECT l.id, body, founding_date, dated(body, '.resolutionDate') AS passed, dated(body, '.signingDate') AS signed
    FROM legal l JOIN businesses b ON b.id = business_id WHERE transaction_id IS NULL AND k = 'specialResolution'
), broken AS (
    SELECT id AS filing_id, unnest([
        if(val(body, '.resolution') IS NULL, 'text_missing', NULL),
        if(val(body, '.signatory.givenName') IS NULL, 'given_name_missing', NULL),
        if(val(body, '.signatory.familyName') IS NULL, 'family_name_missing', NULL),
        if(passed IS NULL, 'resolution_date_missing', NULL), if(signed IS NULL, 'signing_date_missing', NULL),
        if(passed < founding_date::DATE, 'resolution_before_founding', NULL),
        if(passed > '2022-07-02', 'resolution_future', NULL), if(signed > '2022-07-02', 'signing_future', NULL),
        if(signed < passed, 'signed_before_resolution', NULL)]) AS rule
    FROM resolutions
)
FROM broken WHERE rule IS NOT NULL
