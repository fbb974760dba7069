WITH RECURSIVE trade AS (
    SELECT consignor_pk, consignee_pk FROM ${shipment_parties} WHERE consignor_pk <> consignee_pk
), firm AS (
    SELECT oh_pk, count(*) FILTER (sends) AS shipments_out, count(*) FILTER (NOT sends) AS shipments_in,
           count(*) OVER () AS firms
    FROM (SELECT unnest([consignor_pk, consignee_pk]) AS oh_pk, unnest([true, false]) AS sends FROM trade)
    GROUP BY oh_pk
), ranked AS (
    SELECT 0 AS step, oh_pk, shipments_out, shipments_in, 1 / firms AS score FROM firm
    UNION ALL
    SELECT step + 1, oh_pk, firm.shipments_out, firm.shipments_in,
           0.15 / firms + 0.85 * (coalesce(received, 0)
               + coalesce(sum(score) FILTER (firm.shipments_out = 0) OVER (), 0) / firms)
    FROM ranked
    JOIN firm USING (oh_pk)
    LEFT JOIN (
        SELECT consignee_pk AS oh_pk, sum(score / shipments_out) AS received
        FROM ranked JOIN trade ON consignor_pk = ranked.oh_pk
        GROUP BY consignee_pk
    ) USING (oh_pk)
    WHERE step < 20
)
SELECT * EXCLUDE (step) FROM ranked WHERE step = 20
