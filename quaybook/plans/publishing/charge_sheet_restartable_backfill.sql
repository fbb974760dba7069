SELECT coalesce(strftime(shipment_etd, '%Y-%m'), 'unknown') AS departure_month,
       if(year(shipment_etd) < 2024, 1, 2) AS written_in_run,
       count(*) AS sheet_rows, count(DISTINCT js_pk) AS shipment_count, count(ar_transaction_num) AS invoiced_rows
FROM ${keyed_charge_sheet}
GROUP BY ALL
