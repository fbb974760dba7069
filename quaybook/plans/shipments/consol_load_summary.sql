WITH aboard AS (
    SELECT DISTINCT jn_jk AS jk_pk, js_pk AS job_shipment_pk
    FROM job_con_ship_link JOIN job_shipment ON js_pk = jn_js
    WHERE NOT js_iscancelled
)
SELECT jk_pk,
       count(job_shipment_pk) AS shipment_count,
       count(DISTINCT consignor_pk) AS consignor_count,
       coalesce(sum(equivalent_weight), 0) AS weight_kg,
       coalesce(sum(equivalent_volume), 0) AS volume_m3,
       coalesce(sum(teu_sum), 0) AS teu,
       count(job_shipment_pk) - count(equivalent_weight) AS unweighed_count
FROM job_consol
LEFT JOIN aboard USING (jk_pk)
LEFT JOIN ${shipment_parties} USING (job_shipment_pk)
LEFT JOIN ${shipment_cargo_measures} USING (job_shipment_pk)
LEFT JOIN ${shipment_container_summary} USING (job_shipment_pk)
GROUP BY jk_pk
