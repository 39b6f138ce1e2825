SELECT id AS business_id, roll(coalesce(last_ar_date, founding_date), 12) AS next_anniversary,
    lapse(coalesce(last_ar_date, founding_date)) AS lapses_at, yes(lapses_at > clock()) AS good_standing,
    (coalesce(last_ar_year, year(founding_date)) + 1)::INT AS ar_year,
    window_opens(legal_type, ar_year, founding_date) AS window_start,
    if(window_start IS NULL, NULL,
        least(window_closes(legal_type, ar_year, founding_date), DATE '2022-07-02')) AS window_end
FROM businesses
