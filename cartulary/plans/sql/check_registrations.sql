WITH firms AS (
    SELECT *, filing_type = 'registration' AS is_new, [lower(r) FOR r IN all_roles(main)] AS held,
        if(is_new, txt(main, '.nameRequest.legalType'), txt(d, '.business.legalType')) AS kind
    FROM filed WHERE transaction_id IS NULL AND filing_type IN ('registration', 'changeOfRegistration')
), broken AS (
    SELECT id AS filing_id, unnest(if(is_new AND NOT yes(kind IN ('SP', 'GP')), ['legal_type'], [
        if((is_new OR obj(main, '.nameRequest') IS NOT NULL) AND nr_number IS NULL, 'request_unknown', NULL),
        if(NOT consumable, 'request_not_consumable', NULL),
        if(nr_number IS NULL OR val(main, '.nameRequest.legalName') = approved_name, NULL, 'name_mismatch'),
        if(val(main, '.business.naics.naicsCode') IS NULL
            OR class_title = txt(main, '.business.naics.naicsDescription'), NULL, 'industry'),
        if((is_new OR len(items(main, '.parties')) > 0) AND kind IN ('SP', 'GP')
            AND (times(held, 'completing party') = 0
           OR if(kind = 'SP', times(held, 'proprietor') < 1, times(held, 'partner') < 2)), 'parties', NULL),
        if(is_new AND kind = 'SP' AND val(main, '.businessType') IS NULL, 'business_type', NULL),
        if(NOT is_new OR dated(main, '.startDate') BETWEEN '2020-07-02' AND '2022-09-30', NULL, 'start_date')])) AS rule
    FROM firms LEFT JOIN requests ON nr_number = val(main, '.nameRequest.nrNumber')
    LEFT JOIN industries ON code = val(main, '.business.naics.naicsCode')
)
FROM broken WHERE rule IS NOT NULL
