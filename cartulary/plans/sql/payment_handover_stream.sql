WITH invoiced AS (FROM filings QUALIFY id = min(id) OVER (PARTITION BY payment_id)),
paid AS (
    SELECT id AS filing_id, effective_date, min(received_at) AS paid_at
    FROM deliveries JOIN invoiced ON payment_id = token(m, '.paymentToken.id')
    WHERE subject = 'payment' AND txt(m, '.paymentToken.statusCode') = 'COMPLETED' GROUP BY ALL
), announced AS (SELECT whole(m, '.filing.id') AS id, received_at FROM deliveries WHERE subject = 'filer')
SELECT filing_id, paid_at, min(received_at) AS announced_at,
    CASE WHEN announced_at IS NOT NULL THEN 'handed_over' WHEN effective_date > paid_at THEN 'deferred'
    ELSE 'stuck' END AS outcome
FROM paid LEFT JOIN announced ON id = filing_id AND received_at BETWEEN paid_at - INTERVAL 1 SECOND
    AND paid_at + INTERVAL 1 HOUR
GROUP BY filing_id, paid_at, effective_date
