WITH changes AS (
    SELECT filing_id, previous_filing_id AS at_filing, main FROM previous_filings JOIN filed ON id = filing_id
    WHERE status = 'COMPLETED' AND filing_type = 'changeOfRegistration' AND previous_filing_id IS NOT NULL
), stored AS (
    SELECT at_filing, address_type,
        arg_max(concat(street, '|', street_additional, '|', city, '|', region, '|', postal_code), id) AS line
    FROM children_at('addresses_version') WHERE office_type = 'businessOffice' GROUP BY ALL
), moved AS (
    SELECT filing_id, address_type
    FROM (SELECT *, obj(main, '.offices.businessOffice.' || address_type || 'Address') AS a
          FROM changes, (VALUES ('mailing'), ('delivery')) t(address_type))
    LEFT JOIN stored USING (at_filing, address_type)
    WHERE a IS NOT NULL AND line IS DISTINCT FROM concat(txt(a, '.streetAddress'), '|',
        txt(a, '.streetAddressAdditional'), '|',
        txt(a, '.addressCity'), '|', txt(a, '.addressRegion'), '|', txt(a, '.postalCode'))
), owners AS (
    SELECT at_filing, party_id, arg_min(name, id) AS name FROM children_at('role_versions')
    WHERE cessation_date IS NULL AND role IN ('proprietor', 'partner') AND party_id IS NOT NULL
    GROUP BY at_filing, party_id
), listed AS (
    SELECT filing_id, party_id, name != officer_key(e) AS renamed
    FROM (SELECT *, unnest(items(main, '.parties')) AS e FROM changes) c
    LEFT JOIN owners o ON o.at_filing = c.at_filing AND party_id = whole(e, '.officer.id')
    WHERE list_has_any(role_types(e), ['Proprietor', 'Partner'])
)
SELECT filing_id, at_filing AS previous_filing_id,
    yes(val(main, '.nameRequest.legalName') != coalesce(legal_name, '')) AS name_changed,
    yes(val(main, '.business.naics.naicsCode') != coalesce(naics_code, '')) AS industry_changed,
    filing_id IN (SELECT filing_id FROM moved WHERE address_type = 'mailing') AS mailing_changed,
    filing_id IN (SELECT filing_id FROM moved WHERE address_type = 'delivery') AS delivery_changed,
    (SELECT count(*) FROM listed l WHERE l.filing_id = c.filing_id AND party_id IS NULL) AS parties_new,
    (SELECT count(*) FROM listed l WHERE l.filing_id = c.filing_id AND renamed) AS parties_renamed,
    if(len(items(main, '.parties')) = 0, 0, (SELECT count(*) FROM owners o WHERE o.at_filing = c.at_filing)
        - (SELECT count(DISTINCT party_id) FROM listed l WHERE l.filing_id = c.filing_id)) AS parties_ceased
FROM changes c LEFT JOIN business_at USING (at_filing)
