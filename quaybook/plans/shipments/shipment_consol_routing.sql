WITH owner AS ${address_owners}
SELECT js_pk, jn_pk,
       jk_uniqueconsignref AS consol_no, jk_masterbillnum AS consol_master_bill_num,
       jk_agenttype AS consol_agent_type, jk_consolmode AS consol_mode,
       consol.jk_transportmode AS consol_transport_mode,
       (SELECT owner_code FROM owner WHERE address = jk_oa_receivingforwarderaddress) AS receiving_agent_code,
       (SELECT owner_code FROM owner WHERE address = jk_oa_sendingforwarderaddress) AS sending_agent_code,
       jw_vessel AS vessel, jw_voyageflight AS voyage
FROM job_shipment
LEFT JOIN job_con_ship_link ON jn_js = js_pk
LEFT JOIN job_consol AS consol ON consol.jk_pk = jn_jk
LEFT JOIN ${consol_legs} AS leg ON leg.jk_pk = consol.jk_pk AND travel_order = 1
