SELECT f.id AS filing_id, coalesce(identifier, temp_reg) AS identifier, filing_type,
    (epoch_us(clock()) - epoch_us(payment_completion_date)) // 1000000 AS waiting_seconds,
    yes(effective_date > clock()) AS awaiting_effective_date
FROM filings f LEFT JOIN businesses b ON b.id = business_id
WHERE status = 'PAID' AND payment_completion_date < clock() - INTERVAL 1 HOUR
