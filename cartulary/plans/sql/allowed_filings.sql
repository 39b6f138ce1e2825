WITH rules(state, actors, filing_types, legal_types) AS (VALUES
    ('ACTIVE', 'user staff', 'alteration', 'BC BEN ULC'),
    ('ACTIVE', 'user staff', 'annualReport changeOfAddress changeOfDirectors', 'CP BEN'),
    ('ACTIVE', 'user staff', 'registration changeOfRegistration', 'SP GP'),
    ('ACTIVE', 'user staff', 'dissolution', 'CP BC BEN CC ULC LLC SP GP'),
    ('ACTIVE', 'user staff', 'incorporationApplication', 'CP BC BEN'),
    ('ACTIVE', 'user staff', 'specialResolution', 'CP'),
    ('ACTIVE', 'user staff', 'transition', 'BC BEN'),
    ('ACTIVE', 'staff', 'conversion', 'SP GP BEN'),
    ('ACTIVE', 'staff', 'correction', 'CP BEN'),
    ('ACTIVE', 'staff', 'courtOrder registrarsNotation registrarsOrder', 'CP BC BEN CC ULC LLC'),
    ('HISTORICAL', 'staff', 'courtOrder registrarsNotation registrarsOrder fullRestoration', 'CP BC BEN CC ULC LLC'),
    ('HISTORICAL', 'staff', 'limitedRestoration', 'BC BEN CC ULC LLC'))
SELECT id AS business_id, actor, unnest(split(filing_types, ' ')) AS filing_type, yes(admin_freeze) AS blocked
FROM businesses JOIN (SELECT *, unnest(split(actors, ' ')) AS actor FROM rules) USING (state)
WHERE list_contains(split(legal_types, ' '), legal_type)
