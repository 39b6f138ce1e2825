SELECT record_id, corp_num,
    CASE WHEN kind = 'office' AND mailing_addr IS NOT NULL THEN
             CASE WHEN missing(mailing_addr.country_typ_cd) THEN 'country_missing'
                  WHEN resolved(mailing_addr.country_typ_cd) IS NULL THEN 'country_unknown' END
         WHEN kind = 'description' THEN
             CASE WHEN missing(naics_code) THEN 'code_missing' WHEN length(naics_code) < 6 THEN 'code_short'
                  WHEN missing(text_value) THEN 'description_missing'
                  WHEN length(text_value) > 150 THEN 'description_long'
                  WHEN regexp_matches(text_value, '\[NAICS-\d{6}\]', 'i') THEN 'description_tagged' END END AS rule
FROM legacy_records JOIN legacy_corporations USING (corp_num)
WHERE corp_type_cd IN ('SP', 'GP') AND recognition_dts BETWEEN '2000-01-01' AND '2022-07-02'
    AND coalesce(processed_status, 'FAILED') = 'FAILED' AND rule IS NOT NULL
