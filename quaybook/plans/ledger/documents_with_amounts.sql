SELECT acc_transaction_header.*,
       count(al_pk) AS line_count,
       coalesce(sum(al_lineamount), 0) AS net_amount,
       coalesce(sum(al_gstvat), 0) AS tax_amount,
       coalesce(sum(al_osamount), 0) AS os_amount
FROM acc_transaction_header
LEFT JOIN acc_transaction_lines ON al_ah = ah_pk
GROUP BY ALL
