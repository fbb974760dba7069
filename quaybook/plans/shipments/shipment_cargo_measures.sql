WITH weight(unit, kilograms) AS (
    VALUES ('KG', 1), ('G', 0.001), ('T', 1000), ('LB', 0.45359237), ('OZ', 0.028349523125)
), volume(unit, cubic_metres) AS (
    VALUES ('M3', 1), ('L', 0.001), ('CF', 0.028316846592), ('CY', 0.764554857984), ('CI', 0.000016387064)
), chargeable(by_volume, imperial, unit) AS (
    VALUES (true, true, 'CF'), (true, false, 'M3'), (false, true, 'LB'), (false, false, 'KG')
)
SELECT js_pk AS job_shipment_pk,
       js_actualweight AS actual_weight, js_unitofweight AS unit_of_weight,
       js_actualchargeable AS actual_chargeable, chargeable.unit AS actual_chargeable_units,
       round(js_actualweight::DECIMAL(38, 3) * kilograms, 3)::DECIMAL(38, 3) AS equivalent_weight,
       'KG' AS equivalent_weight_units,
       js_actualvolume AS actual_volume, js_unitofvolume AS unit_of_volume,
       round(js_actualvolume::DECIMAL(38, 3) * cubic_metres, 3)::DECIMAL(38, 3) AS equivalent_volume,
       'M3' AS equivalent_volume_units
FROM job_shipment
LEFT JOIN weight ON weight.unit = js_unitofweight
LEFT JOIN volume ON volume.unit = js_unitofvolume
JOIN chargeable
  ON by_volume = (js_transportmode IN ('SEA', 'FSA', 'RAI') IS TRUE)
 AND imperial = ((js_unitofweight IN ('LB', 'OZ', 'LT', 'OT') AND js_unitofvolume IN ('CF', 'CY', 'CI')) IS TRUE)
