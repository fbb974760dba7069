SELECT ah_gc, ah_ledger, currency, date_trunc('month', ah_postdate)::DATE AS post_month,
       count(*) AS line_count,
       coalesce(sum(al_lineamount), 0) AS booked_amount,
       coalesce(sum(round(local_amount * todays_rate, 2)), 0)::DECIMAL(38, 4) AS market_amount,
       booked_amount - market_amount AS variance
FROM ${ledger_line_conversion}
JOIN ${ledger_line_market_rate} USING (al_pk)
JOIN acc_transaction_lines USING (al_pk)
JOIN acc_transaction_header USING (ah_pk)
JOIN ref_code ON ref_kind = 'COMPANY' AND ref_pk = ah_gc
WHERE gc_rx_nklocalcurrency = 'MYR' AND rate_status = 'converted' AND todays_rate > 0
GROUP BY ah_gc, ah_ledger, currency, post_month
