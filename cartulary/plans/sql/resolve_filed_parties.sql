WITH parties AS (SELECT id, business_id, unnest(entries(main, '.parties'), max_depth := 2) FROM filed WHERE is_due),
listed AS (
    SELECT *, officer_key(e) AS name, word(txt(e, '.officer.organizationName')) IS NOT NULL AS corporate,
        coalesce(word(txt(e, '.officer.firstName')), word(txt(e, '.officer.middleInitial')),
                 word(txt(e, '.officer.middleName')), word(txt(e, '.officer.lastName'))) IS NOT NULL AS personal,
        replace(lower(unnest(role_types(e))), ' ', '_') AS code, unnest(range(len(role_types(e))))::INT AS role_position
    FROM parties
)
SELECT id AS filing_id, pos AS party_position, role_position, name,
    if(code IN ('director', 'incorporator', 'completing_party', 'proprietor', 'partner', 'custodian', 'liquidator'),
        code, NULL) AS role,
    if(code IN ('incorporator', 'completing_party'), 'filing', 'business') AS attached_to,
    yes((txt(e, '.officer.partyType') = 'person' AND (corporate OR NOT personal))
        OR (txt(e, '.officer.partyType') = 'organization' AND (personal OR NOT corporate))) AS inconsistent,
    (SELECT arg_min_null(r.party_id, r.id) FROM roles_now r
        WHERE r.business_id = l.business_id AND r.name = l.name AND r.name != '') AS party_id
FROM listed l
