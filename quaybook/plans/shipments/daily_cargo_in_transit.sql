WITH journey AS (
    SELECT js_transportmode, js_e_dep::DATE AS start, js_e_arv::DATE - js_e_dep::DATE AS days, teu_sum
    FROM job_shipment JOIN ${shipment_container_summary} ON job_shipment_pk = js_pk
    WHERE NOT js_iscancelled AND days BETWEEN 0 AND 365
)
SELECT js_transportmode AS transport_mode, start + elapsed::INT AS transit_day,
       count(*) AS in_transit,
       count(*) FILTER (elapsed = 0) AS departures,
       count(*) FILTER (elapsed = days) AS arrivals,
       coalesce(sum(teu_sum), 0) AS teu
FROM (SELECT *, unnest(range(days + 1)) AS elapsed FROM journey)
GROUP BY ALL
