WITH applications AS (
    SELECT *, yes(txt(d, '.business.legalType') = 'CP') AS cp, all_roles(main) AS held,
        timed(d, '.header.effectiveDate') AS t,
        list_filter(texts(main, '.parties', '.mailingAddress.addressCountry'), lambda c: c != '') AS countries,
        flatten([json_type(obj(p, '.mailingAddress'), '$.*') FOR p IN items(main, '.parties')]) AS field_types
    FROM filed WHERE transaction_id IS NULL AND filing_type = 'incorporationApplication' AND main IS NOT NULL
), broken AS (
    SELECT id AS filing_id, unnest([
        if(times(held, 'Completing Party') != 1, 'completing_party', NULL),
        if(cp = (times(held, 'Incorporator') > 0), 'incorporator', NULL),
        if(times(held, 'Director') < if(cp, 3, 1), 'directors', NULL),
        if(times(field_types, 'NULL') > 0, 'mailing_null', NULL),
        if(cp AND times(texts(main, '.parties', '.mailingAddress.addressRegion'), 'BC') = 0, 'mailing_region', NULL),
        if(cp AND times(countries, 'CA') <= len(countries) / 2, 'mailing_country', NULL),
        if(cp AND (val(main, '.cooperative.rulesFileKey') || val(main, '.cooperative.rulesFileName')
                   || val(main, '.cooperative.memorandumFileKey') || val(main,
                       '.cooperative.memorandumFileName')) IS NULL, 'documents', NULL),
        if(val(d, '.header.effectiveDate') IS NOT NULL AND t IS NULL, 'effective_format', NULL),
        if(t < clock() + INTERVAL 2 MINUTE, 'effective_soon', NULL),
        if(t > clock() + INTERVAL 10 DAY, 'effective_far', NULL)]) AS rule
    FROM applications
)
FROM broken WHERE rule IS NOT NULL
