WITH quoted AS (
    SELECT al_pk, al_rx_nktransactioncurrency AS currency, ah_postdate, al_osamount,
           min(re_sellrate) AS lowest, max(re_sellrate) AS highest
    FROM acc_transaction_lines
    JOIN acc_transaction_header ON ah_pk = al_ah
    JOIN ref_exchange_rate
      ON re_rx_nkexcurrency = al_rx_nktransactioncurrency AND ah_postdate BETWEEN re_startdate AND re_expirydate
    WHERE re_exratetype = 'BUY' AND currency <> 'MYR'
    GROUP BY ALL
)
SELECT currency, ah_postdate::DATE AS post_day, min(lowest) AS lowest_rate, max(highest) AS highest_rate,
       count(*) AS line_count, coalesce(sum(abs(al_osamount)), 0) AS gross_amount
FROM quoted
WHERE lowest < highest
GROUP BY ALL
