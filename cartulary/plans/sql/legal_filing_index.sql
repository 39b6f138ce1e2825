SELECT id AS filing_id, (row_number() OVER (PARTITION BY id ORDER BY length(k), k) - 1)::INT AS position,
    k AS legal_filing,
    yes(k = filing_type) AS is_main, business_id, status
FROM legal
