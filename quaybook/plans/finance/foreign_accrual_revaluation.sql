-- DuckDB divides decimals as doubles, so the cross rate uses integers.
WITH accrual AS (
    SELECT jr_gc, side, currency, gc_rx_nklocalcurrency AS books, foreign_amount, booked_amount,
           date_trunc('month', js_e_dep) AS since, date_trunc('month', ah_postdate) AS until
    FROM (
        SELECT jr_gc, jr_jh, unnest(['cost', 'sell']) AS side,
               unnest([jr_rx_nkcostcurrency, jr_rx_nksellcurrency]) AS currency,
               unnest([jr_oscostamt, jr_ossellamt]) AS foreign_amount,
               unnest([jr_localcostamt, jr_localsellamt]) AS booked_amount,
               unnest([jr_al_apline, jr_al_arline]) AS line_pk
        FROM job_charge
    )
    JOIN ref_code ON ref_kind = 'COMPANY' AND ref_pk = jr_gc
    JOIN job_header ON jh_pk = jr_jh
    JOIN job_shipment ON js_pk = jh_parentid
    LEFT JOIN acc_transaction_lines ON al_pk = line_pk
    LEFT JOIN acc_transaction_header ON ah_pk = al_ah
    WHERE booked_amount <> 0 AND foreign_amount IS NOT NULL AND currency <> gc_rx_nklocalcurrency
), exposure AS (
    SELECT jr_gc, side, currency, books, first_day::DATE AS month, count(*) AS open_count,
           sum(foreign_amount) AS foreign_amount, sum(booked_amount) AS booked_amount
    FROM (SELECT *, unnest(generate_series(since, TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS first_day FROM accrual)
    WHERE until IS NULL OR until > first_day
    GROUP BY ALL
), daily AS (
    SELECT quoted, month, midnight, if(quoted = 'MYR', 1, re_sellrate)::DECIMAL(28, 9) AS rate
    FROM (
        SELECT *, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS midnight
        FROM (SELECT DISTINCT unnest([currency, books]) AS quoted, month FROM exposure)
    )
    LEFT JOIN (SELECT * FROM ref_exchange_rate WHERE re_exratetype = 'BUY')
           ON re_rx_nkexcurrency = quoted AND midnight BETWEEN re_startdate AND re_expirydate
    QUALIFY row_number() OVER (
        PARTITION BY quoted, midnight ORDER BY re_startdate DESC, re_expirydate, re_sellrate NULLS LAST) = 1
), month_end AS (
    SELECT quoted, month, (arg_max(rate, midnight) * 1000000000)::HUGEINT AS rate FROM daily WHERE rate > 0 GROUP BY ALL
)
SELECT jr_gc, side, currency, exposure.month, open_count, foreign_amount, booked_amount,
       (((2000000000 * own.rate + home.rate) // (2 * home.rate))::DECIMAL(28, 0) * 0.000000001)::DECIMAL(38, 9)
           AS closing_rate,
       round(foreign_amount * closing_rate, 2) AS revalued_amount,
       if(side = 'sell', revalued_amount - booked_amount, booked_amount - revalued_amount)::DECIMAL(38, 4)
           AS unrealised_gain
FROM exposure
LEFT JOIN month_end AS own ON own.quoted = currency AND own.month = exposure.month
LEFT JOIN month_end AS home ON home.quoted = books AND home.month = exposure.month
