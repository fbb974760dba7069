SELECT ah_gc, ah_ledger, date_trunc('month', ah_invoicedate)::DATE AS invoice_month,
       if(ah_ledger = 'AP', ap_tax_code, ar_tax_code) AS mapped_tax_code,
       count(*) AS line_count, coalesce(sum(al_lineamount), 0) AS net_amount, coalesce(sum(al_gstvat), 0) AS tax_amount
FROM acc_transaction_lines
JOIN acc_transaction_header ON ah_pk = al_ah
JOIN ref_code ON ref_kind = 'COMPANY' AND ref_pk = ah_gc
LEFT JOIN ${exported_tax_codes} ON at_pk = al_at
WHERE ah_ledger IN ('AP', 'AR') AND gc_rx_nklocalcurrency = 'MYR'
GROUP BY ALL
