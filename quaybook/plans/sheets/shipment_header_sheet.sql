WITH shipment AS (
    SELECT *, js_pk AS job_shipment_pk,
           (SELECT first(jn_jk ORDER BY jn_pk) FROM job_con_ship_link WHERE jn_js = js_pk) AS first_consol
    FROM ${active_shipments}
)
SELECT job_shipment_pk, js_uniqueconsignref AS shipment_id, js_housebill AS house_bill, js_inco AS inco,
       js_bookingreference AS booking_reference, js_uniqueconsignref AS shipment_ref,
       fields.* EXCLUDE (job_shipment_pk),
       rates.* EXCLUDE (jh_pk, currency_count),
       transport.* EXCLUDE (consol_is_forwarding, consol_is_cfs),
       COLUMNS('^(orig|dest)_'),
       shipment_booked_by, shipment_transport_mode, js_packingmode AS packing_mode,
       shipment_origin, shipment_destination, js_rs_nkservicelevel AS service_level, shipment_etd, shipment_eta,
       firms.* EXCLUDE (job_shipment_pk, shipment_booked_by),
       js_oh_importbroker AS import_broker_pk,
       measures.* EXCLUDE (job_shipment_pk),
       js_outerpacks AS outer_packs, js_f3_nkpacktype AS unit_of_outer_packs, js_goodsdescription AS goods_description,
       COLUMNS('^js_(documented|manifested)(.*)') AS '\1_\2',
       js_housebillofladingtype AS house_bill_of_lading_type, js_housebillissuedate AS house_bill_issue_date,
       js_shippedonboard AS shipped_on_board_type, js_shippedonboarddate AS shipped_on_board_date,
       js_nooriginalbills AS no_original_bills, js_nocopybills AS no_copy_bills,
       boxes.* EXCLUDE (job_shipment_pk),
       if(js_iscfsregistered, 'Y', 'N') AS shipment_is_cfs_registered,
       if(js_isforwardregistered, 'Y', 'N') AS shipment_is_forward_registered,
       if(js_isbooking, 'Y', 'N') AS shipment_is_booking,
       coalesce(consol_is_forwarding, 'N') AS consol_is_forwarding,
       coalesce(consol_is_cfs, 'N') AS consol_is_cfs
FROM shipment
JOIN ${shipment_custom_fields} AS fields USING (job_shipment_pk)
JOIN ${active_shipment_geography} AS geography USING (job_shipment_pk)
JOIN ${shipment_parties} AS firms USING (job_shipment_pk)
JOIN ${shipment_cargo_measures} AS measures USING (job_shipment_pk)
JOIN ${shipment_container_summary} AS boxes USING (job_shipment_pk)
LEFT JOIN ${consol_main_transport} AS transport ON job_consol_pk = first_consol
LEFT JOIN job_header ON jh_parentid = js_pk
LEFT JOIN ${job_rate_slots} AS rates USING (jh_pk)
