SELECT l.id AS filing_id, 'filing-' || l.id AS event_id, 'registry.business.' || filing_type AS event_type,
    '/business/' || identifier || '/filing/' || l.id AS event_source, identifier, effective_date,
    temp_reg AS temp_identifier,
    list(k ORDER BY length(k), k) AS legal_filings
FROM legal l JOIN businesses b ON b.id = business_id WHERE is_due GROUP BY ALL
