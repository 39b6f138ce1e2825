WITH last_filings AS (
    FROM filings WHERE status = 'COMPLETED' AND filing_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY filing_date DESC, id DESC) = 1
)
SELECT b.id AS business_id, identifier, legal_name,
    yes(coalesce(last_ar_date, founding_date) > '2021-05-01 19:00:00') AS good_standing,
    (coalesce(last_ar_year, year(founding_date)) + 1)::INT AS next_ar_year,
    to_local(last_coa_date)::DATE AS last_address_change, to_local(last_cod_date)::DATE AS last_director_change,
    f.id AS last_filing_id, username AS last_submitter, class_title AS industry_title,
    coalesce([e FOR e IN examples IF e IS NOT NULL], []) AS industry_examples,
    (SELECT count(*) FROM roles_now r
        WHERE r.business_id = b.id AND role = 'director' AND cessation_date IS NULL) AS directors,
    (SELECT count(*) FROM filings o
     WHERE o.business_id = b.id AND o.status IN ('DRAFT', 'PENDING', 'PENDING_CORRECTION', 'ERROR')) AS open_filings,
    yes(state = 'ACTIVE') AND NOT yes(admin_freeze) AS can_file
FROM businesses b LEFT JOIN last_filings f ON f.business_id = b.id LEFT JOIN registry_users u ON u.id = submitter_id
LEFT JOIN industries ON code = naics_code AND len(examples) > 0
