WITH steps AS (
    SELECT l.id, business_id, k, body, effective_date, identifier,
        row_number() OVER w AS n,
        coalesce(last_value(if(k = 'alteration', val(body, '.business.legalType'), NULL) IGNORE NULLS) OVER w,
            b.legal_type) AS kind,
        if(k = 'annualReport', dated(body, '.annualReportDate'), NULL) AS report_date,
        CASE WHEN k = 'alteration' AND obj(body, '.nameRequest') IS NOT NULL
                 THEN [coalesce(val(body, '.nameRequest.legalName'), numbered_name(identifier))]
             WHEN k IN ('changeOfName', 'changeOfRegistration', 'conversion', 'incorporationApplication')
                  AND coalesce(val(body, '.nameRequest.legalName'), val(body, '.legalName')) IS NOT NULL
                 THEN [coalesce(val(body, '.nameRequest.legalName'), val(body, '.legalName'))] END AS new_name
    FROM legal l JOIN businesses b ON b.id = business_id WHERE is_due
    WINDOW w AS (PARTITION BY business_id ORDER BY effective_date, l.id, length(k), k)
), folded AS (
    SELECT business_id AS id, count(DISTINCT steps.id) AS applied, count(report_date) AS reports,
        arg_max(kind, n) AS kind, arg_max(new_name, n) AS new_name,
        arg_max(coalesce(if(kind = 'CP', dated(body, '.annualGeneralMeetingDate'), NULL), report_date), n)
            FILTER (report_date IS NOT NULL) AS reported,
        max(effective_date) FILTER (k = 'dissolution') AS dissolved,
        max(effective_date) FILTER (k = 'changeOfAddress') AS moved,
        max(effective_date) FILTER (k = 'changeOfDirectors' AND len(items(body, '.directors')) > 0) AS reseated,
        arg_max(flag(body, '.hasProvisions'), n) FILTER (k = 'transition') AS restricted
    FROM steps GROUP BY business_id
)
SELECT id AS business_id, if(new_name IS NULL, legal_name, new_name[1]) AS legal_name,
    coalesce(kind, legal_type) AS legal_type,
    if(dissolved IS NULL, state, 'HISTORICAL') AS state, coalesce(dissolved, dissolution_date) AS dissolution_date,
    if(reports > 0, coalesce(last_ar_year, year(founding_date)) + reports, last_ar_year)::INT AS last_ar_year,
    coalesce(reported::TIMESTAMPTZ, last_ar_date) AS last_ar_date, coalesce(moved, last_coa_date) AS last_coa_date,
    coalesce(reseated, last_cod_date) AS last_cod_date, coalesce(restricted, restriction_ind) AS restriction_ind,
    coalesce(applied, 0) AS applied
FROM businesses LEFT JOIN folded USING (id)
