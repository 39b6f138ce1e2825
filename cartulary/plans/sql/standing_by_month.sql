WITH known AS (
    SELECT month_start::DATE AS month_start, business_id, max(transaction_id) AS t
    FROM generate_series(DATE '2019-04-01', DATE '2022-07-01', INTERVAL 1 MONTH) m(month_start)
    JOIN filings ON completion_date < month_start GROUP BY ALL
), held AS (
    FROM known JOIN businesses_version v ON id = business_id AND covers(v, t)
    QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY month_start, id) AND operation_type != 2
)
SELECT month_start, coalesce(legal_type, 'unknown') AS legal_type, count(*) AS businesses,
    count(dissolution_date) AS dissolved,
    count(*) FILTER (dissolution_date IS NULL AND lapse(coalesce(last_ar_date, founding_date)) > month_start)
        AS in_good_standing
FROM held GROUP BY 1, 2
