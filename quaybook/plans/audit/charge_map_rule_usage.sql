WITH payable AS (
    SELECT al_ac, count(*) AS lines
    FROM acc_transaction_lines JOIN acc_transaction_header ON ah_pk = al_ah
    WHERE ah_ledger = 'AP'
    GROUP BY al_ac
)
SELECT ref_pk, prefix,
       count(ac_pk) AS matched_codes,
       count(ac_pk) FILTER (wins) AS won_codes,
       coalesce(sum(lines), 0)::BIGINT AS matched_lines,
       coalesce(sum(lines) FILTER (wins), 0)::BIGINT AS won_lines,
       CASE WHEN matched_codes = 0 THEN 'unused' WHEN won_codes = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM ref_code
LEFT JOIN ${payable_rule_matches} ON rule_pk = ref_pk
LEFT JOIN payable ON al_ac = ac_pk
WHERE ref_kind = 'MAP'
GROUP BY ref_pk, prefix
