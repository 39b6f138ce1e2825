WITH terms AS (
    SELECT DISTINCT lower(trim(text_value, ' ')) AS term FROM legacy_records
    WHERE kind = 'description' AND NOT yes(regexp_full_match(naics_code, '\d{6}')) AND length(term) >= 3
), pairs AS (
    SELECT *, CASE WHEN lower(class_title) LIKE '%' || term || '%' THEN 'title'
                   WHEN bool_or(lower(class_title) LIKE '%' || term || '%') OVER (PARTITION BY term) THEN 'example'
                   ELSE 'word' END AS match_kind,
        if(match_kind = 'word', split(term, ' '), [term]) AS pieces
    FROM terms, industries
), counted AS (
    SELECT term, code, class_title, match_kind,
        len([e FOR e IN examples IF match_kind = 'title'
            OR len([p FOR p IN pieces IF lower(e) LIKE '%' || p || '%']) > 0]) AS examples
    FROM pairs
)
FROM counted WHERE match_kind = 'title' OR examples > 0
