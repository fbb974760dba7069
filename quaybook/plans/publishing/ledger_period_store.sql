SELECT coalesce(ref_pk::VARCHAR, 'other') AS company,
       if(ah_ledger IN ('AP', 'AR'), ah_ledger, 'other') AS ledger,
       coalesce(year(ah_invoicedate) * 100 + month(ah_invoicedate), 0)::INTEGER AS month,
       count(DISTINCT ah_pk) AS document_count, count(al_pk) AS line_count,
       coalesce(sum(al_lineamount), 0) AS net_amount, coalesce(sum(al_gstvat), 0) AS tax_amount
FROM acc_transaction_header
FULL JOIN acc_transaction_lines ON al_ah = ah_pk
LEFT JOIN (SELECT ref_pk FROM ref_code WHERE ref_kind = 'COMPANY') ON ref_pk = ah_gc
GROUP BY ALL
