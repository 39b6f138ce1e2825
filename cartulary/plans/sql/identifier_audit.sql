SELECT origin, identifier, count(*) AS uses,
    identifier LIKE 'NR%' OR (regexp_full_match(identifier, '(CP|XCP|BC|FM)\d{7}') AND identifier NOT LIKE '%0000000')
        AS is_valid,
    identifier LIKE 'T%' AND length(identifier) < 11 AS is_temporary,
    regexp_full_match(identifier, '(CP|FP|FM|TRUST|OT)\d+') AS is_issuable
FROM (SELECT 'business' AS origin, identifier FROM businesses
      UNION ALL SELECT 'filing', temp_reg FROM filings UNION ALL SELECT 'party', identifier FROM roles_now)
WHERE identifier IS NOT NULL GROUP BY origin, identifier
