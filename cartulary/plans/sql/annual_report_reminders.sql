WITH companies AS (
    SELECT *, (coalesce(last_ar_year, year(founding_date)) + 1)::INT AS ar_year FROM businesses WHERE legal_type = 'BEN'
)
SELECT id AS business_id, 'due' AS kind, identifier, ar_year FROM companies
WHERE (founding_date::DATE + to_years((ar_year - 1 - year(founding_date))::INT))::DATE
    + INTERVAL 1 YEAR = DATE '2022-07-02'
UNION ALL
SELECT id, 'overdue', identifier, ar_year FROM companies
WHERE coalesce(last_ar_date, founding_date)::DATE <= '2021-07-02'
