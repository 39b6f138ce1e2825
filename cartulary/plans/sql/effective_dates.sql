SELECT f.id AS filing_id,
    CASE WHEN filing_type IN ('incorporationApplication', 'registration')
        AND timed(d, '.header.futureEffectiveDate') IS NOT NULL
             THEN timed(d, '.header.futureEffectiveDate')
         WHEN filing_type = 'changeOfAddress' AND b.id IS NOT NULL AND legal_type IS DISTINCT FROM 'CP'
             THEN from_local(to_local(filing_date)::DATE + 1)
         ELSE coalesce(timed(d, '.header.effectiveDate'), filing_date) END AS requested,
    if(requested < payment_completion_date, payment_completion_date, requested) AS on_completion,
    yes(requested > payment_completion_date) AS future_effective
FROM filed f LEFT JOIN businesses b ON b.id = business_id WHERE transaction_id IS NULL
