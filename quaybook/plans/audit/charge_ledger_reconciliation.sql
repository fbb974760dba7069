WITH claim AS (
    SELECT 'AP' AS side, jr_al_apline AS line_pk, count(*) AS charges, sum(jr_localcostamt) AS amount
    FROM job_charge WHERE jr_al_apline IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'AR', jr_al_arline, count(*), sum(jr_localsellamt)
    FROM job_charge WHERE jr_al_arline IS NOT NULL GROUP BY ALL
), booking AS (
    SELECT side, al_pk AS line_pk, coalesce(if(side = 'AP', -al_lineamount, al_lineamount), 0) AS booked,
           ah_ledger = side AND ah_transactiontype = 'INV' AND ah_jh IS NOT NULL AS needs_charge
    FROM (SELECT *, unnest(['AP', 'AR']) AS side FROM acc_transaction_lines)
    LEFT JOIN acc_transaction_header ON ah_pk = al_ah
)
SELECT side, line_pk,
       CASE
           WHEN booked IS NULL THEN 'no_line'
           WHEN charges > 1 THEN 'several_charges'
           WHEN charges = 1 AND abs(coalesce(amount, 0) - booked) > 0.01 THEN 'amount_differs'
           WHEN charges IS NULL AND needs_charge THEN 'no_charge'
       END AS problem,
       coalesce(charges, 0) AS charge_count, coalesce(amount, 0) AS charge_amount,
       booked::DECIMAL(38, 4) AS ledger_amount
FROM claim FULL JOIN booking USING (side, line_pk)
WHERE problem IS NOT NULL
