WITH by_type AS (
    SELECT js_pk, box.container_type AS kind, sum(box.qty) AS qty, sum(box.qty * box.teu::DECIMAL(38, 3)) AS teu
    FROM job_shipment, unnest(containers) AS t(box)
    GROUP BY ALL
)
SELECT js_pk AS job_shipment_pk,
       sum(qty)::BIGINT AS container_count,
       sum(teu)::DECIMAL(38, 3) AS teu_sum,
       string_agg(qty || ' x ' || kind, ', ' ORDER BY kind) AS container_summary
FROM job_shipment
LEFT JOIN by_type USING (js_pk)
GROUP BY js_pk
