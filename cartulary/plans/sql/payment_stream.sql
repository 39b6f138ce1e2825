WITH payments AS (
    SELECT seq, received_at, token(m, '.paymentToken.id') AS payment_id, txt(m, '.paymentToken.statusCode') AS code
    FROM deliveries WHERE subject = 'payment' AND payment_id IS NOT NULL
), invoiced AS (FROM filings QUALIFY id = min(id) OVER (PARTITION BY payment_id))
SELECT seq, received_at, payment_id, id AS filing_id,
    CASE WHEN id IS NULL THEN 'unmatched' WHEN status = 'COMPLETED' THEN 'already_completed'
         WHEN code = 'TRANSACTION_FAILED' THEN 'failed'
         WHEN code = 'COMPLETED' THEN if(effective_date > received_at, 'deferred', 'released')
         ELSE 'unknown_status' END AS outcome
FROM payments LEFT JOIN invoiced USING (payment_id)
