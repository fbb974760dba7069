WITH leg AS (
    SELECT *, (jw_rl_nkloadport LIKE 'JP%' IS TRUE) <> (jw_rl_nkdiscport LIKE 'JP%' IS TRUE) AS crosses
    FROM ${consol_legs}
    QUALIFY crosses = bool_or(crosses) OVER (PARTITION BY jk_pk)
)
SELECT jk_pk, consol_id, count(*)::INT AS main_leg_count,
       NOT bool_or((jw_rl_nkloadport, jw_rl_nkdiscport) IS NOT DISTINCT FROM (load_port, discharge_port))
           AS mixed_ports,
       NOT bool_or((jw_vessel, jw_voyageflight) IS NOT DISTINCT FROM (vessel, voyage)) AS mixed_voyage,
       NOT bool_or((leg.jw_etd, leg.jw_eta) IS NOT DISTINCT FROM (printed.jw_etd, printed.jw_eta)) AS mixed_dates,
       NOT bool_or((leg.jw_atd, leg.jw_ata) IS NOT DISTINCT FROM (printed.jw_atd, printed.jw_ata))
           AS mixed_actual_dates
FROM leg
JOIN ${consol_main_transport} AS printed ON job_consol_pk = jk_pk
GROUP BY jk_pk, consol_id
HAVING NOT bool_or(
    (jw_rl_nkloadport, jw_rl_nkdiscport, jw_vessel, jw_voyageflight, leg.jw_etd, leg.jw_eta, leg.jw_atd, leg.jw_ata)
    IS NOT DISTINCT FROM
    (load_port, discharge_port, vessel, voyage, printed.jw_etd, printed.jw_eta, printed.jw_atd, printed.jw_ata))
