WITH leg AS ${consol_legs}
SELECT inbound.jk_pk, inbound.travel_order::INT AS transfer_no,
       inbound.jw_rl_nkdiscport AS arrive_port, onward.jw_rl_nkloadport AS depart_port,
       (arrive_port <> depart_port) IS TRUE AS port_break,
       (inbound.jw_eta > onward.jw_etd) IS TRUE AS plan_overlap,
       (inbound.jw_ata > onward.jw_etd) IS TRUE AS missed_connection,
       (SELECT count(DISTINCT js_pk) FROM job_con_ship_link JOIN job_shipment ON js_pk = jn_js
        WHERE jn_jk = inbound.jk_pk) AS shipment_count
FROM leg AS inbound
JOIN leg AS onward ON onward.jk_pk = inbound.jk_pk AND onward.travel_order = inbound.travel_order + 1
WHERE port_break OR plan_overlap OR missed_connection
