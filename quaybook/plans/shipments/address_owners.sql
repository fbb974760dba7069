SELECT address, min(oh_pk) AS owner_pk, first(oh_code ORDER BY oh_pk) AS owner_code
FROM org_header, unnest(addresses) AS t(address)
GROUP BY address
