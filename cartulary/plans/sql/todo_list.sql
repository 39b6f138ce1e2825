WITH unfinished AS (
    SELECT business_id, 'filing' AS kind, id AS filing_id FROM filings
    WHERE status IN ('DRAFT', 'PENDING', 'PENDING_CORRECTION', 'ERROR') AND business_id IN (SELECT id FROM businesses)
), owing AS (
    SELECT *, coalesce(last_ar_year, year(founding_date)) + 1
        + (SELECT count(*) FROM filings
            WHERE business_id = b.id AND filing_type = 'annualReport' AND status != 'COMPLETED') AS y
    FROM businesses b
), tasks AS (
    SELECT id AS business_id, 'conversion' AS kind FROM businesses b WHERE legal_type IN ('SP', 'GP') AND (
        (SELECT count(DISTINCT address_type) FROM addresses_now
         WHERE business_id = b.id AND office_type = 'businessOffice' AND address_type IN ('mailing', 'delivery')) < 2
        OR (SELECT count(*) FROM roles_now
            WHERE business_id = b.id AND role = if(legal_type = 'SP', 'proprietor', 'partner')) < if(legal_type = 'SP',
            1, 2))
    UNION ALL BY NAME FROM unfinished
    UNION ALL BY NAME
    SELECT id AS business_id, 'annual_report' AS kind, ar_year,
        window_opens(legal_type, ar_year, founding_date) AS window_start,
        ar_year = y AND id NOT IN (SELECT business_id FROM unfinished) AS enabled
    FROM (SELECT *, unnest(range(y, 2023))::INT AS ar_year FROM owing) WHERE window_start <= '2022-07-02'
)
SELECT business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY kind != 'conversion', kind != 'filing', filing_id,
        ar_year) AS task_no,
    kind, filing_id, ar_year, window_start, coalesce(enabled, true) AS enabled
FROM tasks
