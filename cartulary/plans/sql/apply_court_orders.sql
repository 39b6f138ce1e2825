WITH carried AS (SELECT *, if(is_order(filing_type), main, obj(main, '.courtOrder')) AS o FROM filed WHERE is_due)
SELECT id AS filing_id, business_id, NOT is_order(filing_type) AS attached, txt(o, '.fileNumber') AS file_number,
    txt(o, '.effectOfOrder') AS effect_of_order, txt(o, '.orderDetails') AS order_details,
    timed(o, '.orderDate') AS order_date
FROM carried WHERE o IS NOT NULL
