WITH written AS (
    SELECT ledger AS report, job_num AS reference, coalesce(local_amount, 0) AS amount,
           [clean_customs_reg_no, charge_mapped_code, mapped_tax_code] AS shown
    FROM ${keyed_export_rows}
    UNION ALL
    SELECT 'SHEET', shipment_no, NULL, [charge_group, shipment_direction, sending_agent_code, vessel]
    FROM ${shipment_charge_sheet}
    UNION ALL
    SELECT 'HEADER', shipment_id, NULL, [carrier, consignor, load_port, orig_country_name, container_summary]
    FROM ${shipment_header_sheet}
)
SELECT report, reference, count(*) AS row_count, sum(amount) AS amount,
       list_aggregate(list_sort(list_distinct(flatten(list(shown)))), 'string_agg', '; ') AS shown
FROM written
GROUP BY ALL
