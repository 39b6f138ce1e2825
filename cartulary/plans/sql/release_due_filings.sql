SELECT id AS filing_id, business_id, effective_date,
    (SELECT min(run) FROM generate_series(clock(), clock() + INTERVAL 7 DAY, INTERVAL 1 HOUR) runs(run)
     WHERE run >= effective_date) AS released_at
FROM filings WHERE status = 'PAID'
