WITH code AS (
    SELECT code.ref_pk, code.ac_code, winner.ap_code,
           (SELECT min(rule.ar_code) FROM ref_code AS rule
            WHERE rule.ref_kind = 'MAP' AND rule.prefix = code.ac_code) AS ar_code
    FROM ref_code AS code
    LEFT JOIN ${payable_rule_matches} AS winner ON winner.ac_pk = code.ref_pk AND winner.wins
    WHERE code.ref_kind = 'CHARGE'
)
SELECT al_pk,
       ac_code AS charge_code,
       coalesce(ap_code, 'ERROR') AS ap_mapped_code,
       ar_code AS ar_mapped_code,
       if(ar_code IS NULL, 'ERROR', NULL) AS ar_error
FROM acc_transaction_lines
LEFT JOIN code ON ref_pk = al_ac
