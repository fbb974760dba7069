SELECT al_pk,
       al_rx_nktransactioncurrency AS currency,
       ah_postdate AS post_date,
       if(currency = 'MYR', 1, re_sellrate)::DECIMAL(18, 9) AS todays_rate,
       if(currency = 'MYR', NULL, re_startdate) AS rate_start
FROM acc_transaction_lines
LEFT JOIN acc_transaction_header ON ah_pk = al_ah
LEFT JOIN (SELECT * FROM ref_exchange_rate WHERE re_exratetype = 'BUY')
       ON re_rx_nkexcurrency = al_rx_nktransactioncurrency AND ah_postdate BETWEEN re_startdate AND re_expirydate
QUALIFY row_number() OVER (PARTITION BY al_pk ORDER BY re_startdate DESC, re_expirydate, re_sellrate NULLS LAST) = 1
