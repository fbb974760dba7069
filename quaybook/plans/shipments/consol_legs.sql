-- A consol's own legs with their place in the list and in travel order.
SELECT jk_pk, jk_transportmode, jk_oa_shippinglineaddress, leg_position, leg.*,
       row_number() OVER (PARTITION BY jk_pk ORDER BY leg.leg_order NULLS LAST, leg_position) AS travel_order
FROM (SELECT *, unnest(legs) AS leg, generate_subscripts(legs, 1) AS leg_position FROM job_consol)
WHERE leg.parent_type = 'CON'
