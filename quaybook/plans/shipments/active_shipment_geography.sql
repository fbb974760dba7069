WITH place AS (
    SELECT port.rl_code, port.rl_portname, port.ref_pk AS rl_pk,
           country.rn_code, country.rn_desc, country.ref_pk AS rn_pk
    FROM ref_code AS port
    LEFT JOIN ref_code AS country ON country.ref_kind = 'COUNTRY' AND country.rn_code = port.rl_rn_nkcountrycode
    WHERE port.ref_kind = 'PORT'
)
SELECT js_pk AS job_shipment_pk, js_transportmode AS shipment_transport_mode,
       js_rl_nkorigin AS shipment_origin, js_rl_nkdestination AS shipment_destination,
       js_e_dep AS shipment_etd, js_e_arv AS shipment_eta,
       o.rl_code AS orig_unloco_code, d.rl_code AS dest_unloco_code,
       o.rl_portname AS orig_unloco_name, d.rl_portname AS dest_unloco_name,
       o.rn_code AS orig_country_code, o.rn_desc AS orig_country_name,
       d.rn_code AS dest_country_code, d.rn_desc AS dest_country_name,
       o.rl_pk AS orig_unloco_pk, d.rl_pk AS dest_unloco_pk, o.rn_pk AS orig_country_pk, d.rn_pk AS dest_country_pk
FROM ${active_shipments}
LEFT JOIN place AS o ON o.rl_code = js_rl_nkorigin
LEFT JOIN place AS d ON d.rl_code = js_rl_nkdestination
