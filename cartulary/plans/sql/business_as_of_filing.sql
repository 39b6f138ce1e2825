SELECT f.id AS filing_id, f.business_id, v.transaction_id AS version_transaction_id, v.legal_name, v.legal_type,
    v.state,
    v.last_ar_year, b.transaction_id AS before_transaction_id, b.legal_name AS name_before,
    a.transaction_id AS after_transaction_id, a.legal_name AS name_after
FROM filings f LEFT JOIN business_at v ON at_filing = f.id
ASOF LEFT JOIN (FROM businesses_version WHERE operation_type != 2) b ON b.id = f.business_id
    AND f.transaction_id > b.transaction_id
ASOF LEFT JOIN (FROM businesses_version WHERE operation_type != 2) a ON a.id = f.business_id
    AND f.transaction_id < a.transaction_id
WHERE f.transaction_id IS NOT NULL AND f.business_id IS NOT NULL
