WITH RECURSIVE link AS (
    SELECT DISTINCT js_pk, jk_pk
    FROM job_con_ship_link JOIN job_shipment ON js_pk = jn_js JOIN job_consol ON jk_pk = jn_jk
), labelled(js_pk, cluster_id) USING KEY (js_pk) AS (
    SELECT js_pk, js_pk FROM job_shipment
    UNION ALL
    SELECT known.js_pk, min(changed.cluster_id)
    FROM labelled AS changed
    JOIN link AS here ON here.js_pk = changed.js_pk
    JOIN link AS there ON there.jk_pk = here.jk_pk
    JOIN recurring.labelled AS known ON known.js_pk = there.js_pk AND known.cluster_id > changed.cluster_id
    GROUP BY known.js_pk
), cluster AS (
    SELECT cluster_id, count(DISTINCT js_pk) AS shipment_count, count(DISTINCT jk_pk) AS consol_count
    FROM labelled LEFT JOIN link USING (js_pk)
    GROUP BY cluster_id
)
FROM labelled JOIN cluster USING (cluster_id)
