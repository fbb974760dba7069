WITH slots AS (
    SELECT jf_jh,
           list(jf_rx_nkratecurrency || ' : JPY ' || format('{:,.2f}', round(jf_baserate, 2))
                ORDER BY jf_rx_nkratecurrency NULLS FIRST) AS labels,
           list(oh_fullname ORDER BY jf_rx_nkratecurrency NULLS FIRST) AS firms
    FROM job_ex_rate
    LEFT JOIN org_header ON oh_pk = jf_oh_org
    WHERE jf_pk IN (SELECT max(jf_pk) FROM job_ex_rate GROUP BY jf_jh, jf_rx_nkratecurrency)
    GROUP BY jf_jh
)
SELECT jh_pk,
       labels[1] AS base_rate1_display, labels[2] AS base_rate2_display, labels[3] AS base_rate3_display,
       labels[4] AS base_rate4_display, labels[5] AS base_rate5_display, labels[6] AS base_rate6_display,
       firms[1] AS curr_org1, firms[2] AS curr_org2, firms[3] AS curr_org3,
       firms[4] AS curr_org4, firms[5] AS curr_org5, firms[6] AS curr_org6,
       coalesce(len(labels), 0)::INT AS currency_count
FROM job_header
LEFT JOIN slots ON jf_jh = jh_pk
