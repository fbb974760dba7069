-- DuckDB divides decimals as doubles, so the mean rate uses integers.
WITH booked AS (
    SELECT ah_gc, date_trunc('month', ah_postdate)::DATE AS post_month, code.ac_chargegroup AS charge_group,
           company.gc_rx_nklocalcurrency AS currency, count(*) AS line_count,
           coalesce(sum(al_lineamount) FILTER (ah_ledger = 'AR'), 0) AS sold,
           coalesce(sum(al_lineamount) FILTER (ah_ledger = 'AP'), 0) AS bought
    FROM acc_transaction_lines
    JOIN acc_transaction_header ON ah_pk = al_ah
    JOIN ref_code AS company ON company.ref_kind = 'COMPANY' AND company.ref_pk = ah_gc
    LEFT JOIN ref_code AS code ON code.ref_kind = 'CHARGE' AND code.ref_pk = al_ac
    WHERE ah_ledger IN ('AP', 'AR') AND ah_postdate IS NOT NULL
    GROUP BY ALL
), daily AS (
    SELECT currency, post_month, midnight, if(currency = 'MYR', 1, re_sellrate)::DECIMAL(18, 9) AS rate
    FROM (
        SELECT *, unnest(generate_series(post_month, last_day(post_month), INTERVAL 1 DAY)) AS midnight
        FROM (SELECT DISTINCT currency, post_month FROM booked)
    )
    LEFT JOIN (SELECT * FROM ref_exchange_rate WHERE re_exratetype = 'BUY')
           ON re_rx_nkexcurrency = currency AND midnight BETWEEN re_startdate AND re_expirydate
    QUALIFY row_number() OVER (
        PARTITION BY currency, midnight ORDER BY re_startdate DESC, re_expirydate, re_sellrate NULLS LAST) = 1
), monthly AS (
    SELECT currency, post_month,
           (((2 * (sum(rate) * 1000000000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(28, 0) * 0.000000001)
               ::DECIMAL(18, 9) AS average_rate,
           arg_max(rate, midnight) AS closing_rate
    FROM daily WHERE rate > 0 GROUP BY ALL
), translated AS (
    SELECT ah_gc, post_month, charge_group, average_rate, closing_rate,
           round(sold * average_rate, 2) AS revenue, round(-bought * average_rate, 2) AS cost,
           round((sold + bought) * (closing_rate - average_rate), 2) AS translation_difference,
           if(average_rate IS NULL, line_count, 0) AS untranslated_lines
    FROM booked LEFT JOIN monthly USING (currency, post_month)
)
FROM translated
UNION ALL
SELECT NULL, post_month, charge_group, NULL, NULL, coalesce(sum(revenue), 0), coalesce(sum(cost), 0),
       coalesce(sum(translation_difference), 0), sum(untranslated_lines)::BIGINT
FROM translated
GROUP BY post_month, charge_group
