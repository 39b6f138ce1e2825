WITH matched AS (
    SELECT *, legal_type IN ('SP', 'GP') AND NOT missing(bn_9) AND NOT missing(business_program_id)
        AND program_account_ref_no IS NOT NULL AS has_account,
        if(has_account, bn_9 || business_program_id || printf('%04d', program_account_ref_no), bn_15) AS found
    FROM businesses JOIN legacy_corporations ON corp_num = corp_of(identifier)
    WHERE tax_id IS NULL AND legal_type != 'CP'
)
SELECT id AS business_id, identifier, found AS tax_id, if(has_account, 'account', 'corporation') AS origin
FROM matched WHERE NOT missing(found)
