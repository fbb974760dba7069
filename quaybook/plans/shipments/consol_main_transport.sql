WITH leg AS (
    SELECT *, (jw_rl_nkloadport LIKE 'JP%' IS TRUE) <> (jw_rl_nkdiscport LIKE 'JP%' IS TRUE) AS crosses
    FROM ${consol_legs}
), lowest AS (
    SELECT jk_pk, min(COLUMNS('^jw_'))
    FROM (FROM leg QUALIFY crosses = bool_or(crosses) OVER (PARTITION BY jk_pk))
    GROUP BY jk_pk
)
SELECT jk_pk AS job_consol_pk, jk_uniqueconsignref AS consol_id, jk_prepaidcollect AS prepaid_collect,
       jk_oa_departurectoaddress AS cto_address, jk_oa_packdepotaddress AS cfs_address,
       jk_oa_containeryardemptypickupaddress AS container_park_address, owner_code AS carrier,
       jw_rl_nkloadport AS load_port, jw_rl_nkdiscport AS discharge_port,
       jw_vessel AS vessel, jw_voyageflight AS voyage, jw_etd, jw_eta, jw_atd, jw_ata,
       if(jk_isforwarding, 'Y', 'N') AS consol_is_forwarding, if(jk_iscfs, 'Y', 'N') AS consol_is_cfs
FROM job_consol
LEFT JOIN lowest USING (jk_pk)
LEFT JOIN ${address_owners} ON address = jk_oa_shippinglineaddress
