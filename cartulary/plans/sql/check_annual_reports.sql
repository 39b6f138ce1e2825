WITH reports AS (
    SELECT l.id, d, body, legal_type, founding_date, dated(body, '.annualReportDate') AS on_day,
        coalesce(last_ar_year, year(founding_date)) + 1 AS y
    FROM legal l JOIN businesses b ON b.id = business_id WHERE transaction_id IS NULL AND k = 'annualReport'
)
SELECT id AS filing_id,
    CASE WHEN on_day IS NULL THEN 'date_missing' WHEN on_day > '2022-07-02' THEN 'date_future'
         WHEN on_day < window_opens(legal_type, y, founding_date) THEN 'before_window'
         WHEN on_day > window_closes(legal_type, y, founding_date) THEN 'after_window'
         WHEN NOT yes(legal_type IN ('CP', 'XP')) THEN NULL
         WHEN dated(d, '.header.date') IS NULL THEN 'submission_date_missing'
         WHEN year(on_day) = year(dated(d, '.header.date'))
             AND dated(body, '.annualGeneralMeetingDate') IS NULL THEN 'agm_missing'
    END AS rule
FROM reports WHERE rule IS NOT NULL
