WITH started AS (
    SELECT a.corp_num, event_id, bn_15, r.* EXCLUDE (corp_num),
        missing(first_name) AND missing(middle_name) AND missing(last_name) AS impersonal
    FROM awaiting a LEFT JOIN legacy_records r ON start_event_id = event_id
), firms AS (
    SELECT corp_num, event_id, bn_15,
        CASE WHEN bool_or(kind = 'party' AND missing(type_cd)) THEN 'party_type'
             WHEN bool_or(kind = 'party' AND ((type_cd = 'FIO' AND impersonal)
                 OR (type_cd = 'FBO' AND missing(text_value))
                  OR (type_cd = 'FCP' AND impersonal AND missing(text_value)))) THEN 'party_name'
             WHEN count(*) FILTER (kind = 'office') = 0 THEN 'no_office'
             WHEN bool_or(kind IN ('party', 'office') AND len(list_filter([mailing_addr, delivery_addr], lambda a:
                  a IS NOT NULL AND NOT yes(a.address_format_type IN ('BAS', 'FOR', 'ADV', 'OR')))) > 0)
                      THEN 'address_format' END AS reason,
        arg_min_null(text_value, record_id) FILTER (kind = 'name' AND type_cd = 'CO') AS legal_name,
        arg_min_null(naics_code, record_id) FILTER (kind = 'description') AS code,
        arg_min_null(text_value, record_id) FILTER (kind = 'description') AS trade
    FROM started GROUP BY corp_num, event_id, bn_15
)
SELECT corp_num, event_id, (row_number() OVER (ORDER BY event_id) + 99) // 100 AS batch_no,
    if(reason IS NULL, 'COMPLETED', 'FAILED') AS status, reason, legal_name, bn_15 AS tax_id,
    if(code IN ('', 'N/A', '0000'), NULL, code) AS naics_code,
    left(trim(regexp_replace(trade, ' *\[NAICS-(\d+|N/A)\]', '', 'g'), ' ')
         || if(NOT regexp_full_match(naics_code, '\d{6}'), ' (NAICS - ' || naics_code || ')', ''),
         150) AS naics_description
FROM firms
