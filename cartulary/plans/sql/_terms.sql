-- The terms that the statements share. They expect the session's time zone to be UTC.
CREATE OR REPLACE TEMP MACRO clock() AS TIMESTAMPTZ '2022-07-02 19:00:00+00';
CREATE OR REPLACE TEMP MACRO yes(test) AS coalesce(test, false);
CREATE OR REPLACE TEMP MACRO missing(t) AS coalesce(t, '') = '';
CREATE OR REPLACE TEMP MACRO capitals(t) AS upper(replace(t, 'ß', 'SS'));
CREATE OR REPLACE TEMP MACRO sorted_set(l) AS coalesce(list_sort(list_distinct(l)), []);
CREATE OR REPLACE TEMP MACRO to_local(t) AS timezone('America/Vancouver', t);
CREATE OR REPLACE TEMP MACRO from_local(t) AS timezone('America/Vancouver', t::TIMESTAMP);
CREATE OR REPLACE TEMP MACRO roll(t, n) AS t + to_months(n) + to_days((day(t + to_months(n)) != day(t))::INT);
CREATE OR REPLACE TEMP MACRO lapse(t) AS roll(roll(t, 12), 2) + INTERVAL 1 DAY;
CREATE OR REPLACE TEMP MACRO window_opens(kind, y, founded) AS CASE
    WHEN kind IS DISTINCT FROM 'BEN' THEN make_date(y, 1, 1)
    ELSE roll(founded, (12 * (y - year(founded)))::INT)::DATE END;
CREATE OR REPLACE TEMP MACRO window_closes(kind, y, founded) AS CASE
    WHEN kind = 'BEN' THEN window_opens(kind, y, founded) + 60
    WHEN kind = 'CP' THEN if(y = 2020, DATE '2021-10-31', make_date(y + 1, 4, 30))
    ELSE make_date(y, 12, 31) END;

CREATE OR REPLACE TEMP MACRO parsed(t) AS try_cast(t AS JSON);
CREATE OR REPLACE TEMP MACRO kind_at(j, p) AS json_type(j, '$' || p);
CREATE OR REPLACE TEMP MACRO obj(j, p) AS if(kind_at(j, p) = 'OBJECT', json_extract(j, '$' || p), NULL);
CREATE OR REPLACE TEMP MACRO txt(j, p) AS if(kind_at(j, p) = 'VARCHAR', json_extract_string(j, '$' || p), NULL);
CREATE OR REPLACE TEMP MACRO val(j, p) AS nullif(txt(j, p), '');
CREATE OR REPLACE TEMP MACRO whole(j, p) AS
    if(kind_at(j, p) IN ('BIGINT', 'UBIGINT'), try_cast(json_extract_string(j, '$' || p) AS BIGINT), NULL);
CREATE OR REPLACE TEMP MACRO num(j, p) AS
    if(kind_at(j, p) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(json_extract_string(j, '$' || p) AS DOUBLE), NULL);
CREATE OR REPLACE TEMP MACRO token(j, p) AS coalesce(val(j, p), whole(j, p)::VARCHAR);
CREATE OR REPLACE TEMP MACRO flag(j, p) AS yes(json_extract(j, '$' || p)::VARCHAR = 'true');
CREATE OR REPLACE TEMP MACRO dated(j, p) AS try_cast(regexp_extract(txt(j, p), '^\d{4}-\d\d-\d\d$') AS DATE);
CREATE OR REPLACE TEMP MACRO timed(j, p) AS try_cast(
    regexp_extract(txt(j, p), '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$') AS TIMESTAMPTZ);
CREATE OR REPLACE TEMP MACRO items(j, p) AS
    if(kind_at(j, p) = 'ARRAY', json_extract(json_extract(j, '$' || p), '$[*]'), []);
CREATE OR REPLACE TEMP MACRO entries(j, p) AS list_transform(items(j, p), lambda e, i: {'pos': (i - 1)::INT, 'e': e});
CREATE OR REPLACE TEMP MACRO texts(j, p, field) AS list_transform(items(j, p), lambda item: txt(item, field));
CREATE OR REPLACE TEMP MACRO role_types(party) AS texts(party, '.roles', '.roleType');
CREATE OR REPLACE TEMP MACRO all_roles(body)
    AS flatten(list_transform(items(body, '.parties'), lambda q: role_types(q)));
CREATE OR REPLACE TEMP MACRO times(l, wanted) AS len(list_filter(l, lambda x: x = wanted));

CREATE OR REPLACE TEMP MACRO word(t) AS nullif(trim(t, ' '), '');
CREATE OR REPLACE TEMP MACRO name_key(org, a, b, c) AS
    capitals(coalesce(word(org), concat_ws(' ', word(a), word(b), word(c))));
CREATE OR REPLACE TEMP MACRO officer_key(e) AS name_key(
    txt(e, '.officer.organizationName'), txt(e, '.officer.firstName'),
    coalesce(word(txt(e, '.officer.middleInitial')), txt(e, '.officer.middleName')), txt(e, '.officer.lastName'));
CREATE OR REPLACE TEMP MACRO numbered_name(identifier) AS substr(identifier, 3) || ' B.C. LTD.';
CREATE OR REPLACE TEMP MACRO corp_of(identifier) AS if(starts_with(identifier, 'BC'), substr(identifier, 3),
    identifier);
CREATE OR REPLACE TEMP MACRO is_order(t) AS yes(t IN ('courtOrder', 'registrarsNotation', 'registrarsOrder'));
CREATE OR REPLACE TEMP MACRO resolved(t) AS CASE
    WHEN upper(word(t)) IN ('CA', 'CAN', 'CANADA') THEN 'CA'
    WHEN upper(word(t)) IN ('US', 'USA', 'UNITED STATES') THEN 'US'
    WHEN upper(word(t)) IN ('GB', 'GBR', 'UNITED KINGDOM') THEN 'GB'
    WHEN upper(word(t)) IN ('FR', 'FRA', 'FRANCE') THEN 'FR' END;
CREATE OR REPLACE TEMP MACRO type_of_code(c) AS CASE
    WHEN c IN ('OTANN', 'ANNBC') THEN 'annualReport' WHEN c IN ('OTADD', 'NOCAD') THEN 'changeOfAddress'
    WHEN c IN ('OTCDR', 'NOCDR') THEN 'changeOfDirectors' WHEN c IN ('NOALR', 'NOALA') THEN 'alteration'
    WHEN c IN ('OTINC', 'BEINC', 'ICORP', 'ICORU', 'ICORC') THEN 'incorporationApplication'
    WHEN c = 'OTNCN' THEN 'changeOfName' WHEN c = 'OTSPE' THEN 'specialResolution' WHEN c = 'OTDIS' THEN 'dissolved'
    WHEN c = 'OTRES' THEN 'restorationApplication' WHEN c = 'OTVDS' THEN 'voluntaryDissolution'
    WHEN c = 'ADVD2' THEN 'dissolution' WHEN c = 'CRBIN' THEN 'correction' WHEN c = 'TRANS' THEN 'transition'
    WHEN c = 'COURT' THEN 'courtOrder' WHEN c = 'REGSN' THEN 'registrarsNotation'
    WHEN c = 'REGSO' THEN 'registrarsOrder' END;

CREATE OR REPLACE TEMP VIEW filed AS
    SELECT *, obj(parsed(filing_json), '.filing') AS d, obj(parsed(meta_data), '') AS meta,
           obj(d, '."' || nullif(filing_type, '') || '"') AS main,
           yes(transaction_id IS NULL AND status = 'PAID' AND effective_date <= clock()) AS is_due
    FROM filings;
CREATE OR REPLACE TEMP VIEW legal AS
    SELECT *, obj(d, '."' || k || '"') AS body FROM (SELECT *, unnest(json_keys(d)) AS k FROM filed)
    WHERE body IS NOT NULL AND (is_order(k) OR k IN (
        'affidavit', 'alteration', 'annualReport', 'changeOfAddress', 'changeOfDirectors', 'changeOfName',
        'changeOfRegistration', 'conversion', 'correction', 'dissolution', 'incorporationApplication',
        'registration', 'specialResolution', 'transition'));
CREATE OR REPLACE TEMP VIEW structure_bodies AS
    SELECT *, list_position(['incorporationApplication', 'transition', 'conversion', 'alteration'], k) AS priority
    FROM legal WHERE priority > 0 AND transaction_id IS NOT NULL AND business_id IS NOT NULL;
CREATE OR REPLACE TEMP VIEW class_lists AS
    SELECT id, business_id, transaction_id, body FROM structure_bodies
    WHERE len(items(body, '.shareStructure.shareClasses')) > 0 QUALIFY priority = min(priority) OVER (PARTITION BY id);
CREATE OR REPLACE TEMP VIEW translation_lists AS
    SELECT id, business_id, transaction_id, body,
           sorted_set(list_transform(texts(body, '.nameTranslations', '.name'), lambda n: capitals(nullif(n, ''))))
               AS names
    FROM structure_bodies
    WHERE kind_at(body, '.nameTranslations') = 'ARRAY' QUALIFY priority = min(priority) OVER (PARTITION BY id);
CREATE OR REPLACE TEMP VIEW role_versions AS
    SELECT *, name_key(organization_name, first_name, middle_initial, last_name) AS name FROM party_roles_version;
CREATE OR REPLACE TEMP MACRO current_rows(versions) AS TABLE
    SELECT * FROM query_table(versions) WHERE end_transaction_id IS NULL
    QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY id) AND operation_type != 2;
CREATE OR REPLACE TEMP VIEW roles_now AS FROM current_rows('role_versions');
CREATE OR REPLACE TEMP VIEW addresses_now AS FROM current_rows('addresses_version');
CREATE OR REPLACE TEMP MACRO covers(v, t) AS v.transaction_id <= t
    AND (v.end_transaction_id IS NULL OR v.end_transaction_id > t);
CREATE OR REPLACE TEMP VIEW business_at AS
    SELECT f.id AS at_filing, v.* FROM filings f
    JOIN businesses_version v ON v.id = f.business_id AND covers(v, f.transaction_id)
    QUALIFY v.transaction_id = max(v.transaction_id) OVER (PARTITION BY f.id) AND operation_type != 2;
CREATE OR REPLACE TEMP MACRO children_at(versions) AS TABLE
    SELECT f.id AS at_filing, f.transaction_id AS t, v.*
    FROM filings f JOIN (SELECT DISTINCT id, business_id FROM query_table(versions)) ever USING (business_id)
    JOIN query_table(versions) v ON v.id = ever.id AND covers(v, f.transaction_id)
    QUALIFY v.transaction_id = max(v.transaction_id) OVER (PARTITION BY f.id, v.id)
        AND v.operation_type != 2 AND v.business_id = f.business_id;
CREATE OR REPLACE TEMP VIEW previous_filings AS
    SELECT f.id AS filing_id, f.business_id, p.id AS previous_filing_id, p.effective_date AS previous_effective_date
    FROM filings f LEFT JOIN filings p
        ON p.business_id = f.business_id AND p.status = 'COMPLETED' AND p.id < f.id
            AND p.effective_date < f.effective_date
    WHERE f.business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY p.effective_date DESC, p.id DESC) = 1;
CREATE OR REPLACE TEMP VIEW requests AS
    SELECT *, yes(state = 'APPROVED'
        OR (state = 'CONDITIONAL' AND (missing(consent_flag) OR consent_flag IN ('R', 'N')))) AS consumable,
           list_filter(names, lambda n: (state, n.state) IN (('APPROVED', 'APPROVED'),
               ('CONDITIONAL', 'CONDITION')))[1].name AS approved_name
    FROM name_requests;
CREATE OR REPLACE TEMP VIEW industries AS
    SELECT code, class_title, coalesce([e.description FOR e IN elements
        IF e.label IN ('All examples', 'Illustrative example(s)')], []) AS examples
    FROM industry_codes WHERE code_level = 5 AND edition_year = 2022 AND edition_version = 1
    QUALIFY id = min(id) OVER (PARTITION BY code);
CREATE OR REPLACE TEMP VIEW deliveries AS SELECT *, obj(parsed(payload), '') AS m
FROM (SELECT DISTINCT * FROM queue_messages);
CREATE OR REPLACE TEMP VIEW awaiting AS
    SELECT c.*, e.event_id FROM legacy_corporations c JOIN legacy_events e USING (corp_num)
    QUALIFY event_id = min(event_id) OVER (PARTITION BY corp_num)
        AND event_type_cd = 'FILE' AND filing_type_cd = 'FRREG' AND processed_status IS DISTINCT FROM 'COMPLETED';
