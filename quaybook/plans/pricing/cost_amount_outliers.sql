WITH peers AS (
    SELECT jr_ac, jr_rx_nkcostcurrency, count(*) AS peer_count,
           list(jr_oscostamt ORDER BY jr_oscostamt)[(count(*) + 3) // 4] AS q1,
           list(jr_oscostamt ORDER BY jr_oscostamt)[(3 * count(*) + 3) // 4] AS q3
    FROM job_charge
    WHERE jr_oscostamt > 0
    GROUP BY jr_ac, jr_rx_nkcostcurrency
)
SELECT jr_jh, jr_ac, jr_oh_costaccount, jr_rx_nkcostcurrency, jr_oscostamt, q1, q3, peer_count
FROM job_charge JOIN peers USING (jr_ac, jr_rx_nkcostcurrency)
WHERE peer_count >= 20 AND jr_oscostamt > q3 + 3 * (q3 - q1)
