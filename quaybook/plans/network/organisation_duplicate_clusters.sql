WITH RECURSIVE link AS (
    SELECT oh_pk, 'name' AS kind,
           translate(oh_fullname, 'abcdefghijklmnopqrstuvwxyz .,', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS key
    FROM org_header
    WHERE key <> ''
    UNION
    SELECT oh_pk, 'registration', entry.ok_customsregno
    FROM org_header, unnest(cus_codes) AS t(entry)
    WHERE entry.ok_codetype = 'REG' AND regexp_matches(entry.ok_customsregno, '[0-9]')
), labelled(oh_pk, cluster_id) USING KEY (oh_pk) AS (
    SELECT oh_pk, oh_pk FROM org_header
    UNION ALL
    SELECT known.oh_pk, min(changed.cluster_id)
    FROM labelled AS changed
    JOIN link AS here ON here.oh_pk = changed.oh_pk
    JOIN link AS there ON there.kind = here.kind AND there.key = here.key
    JOIN recurring.labelled AS known ON known.oh_pk = there.oh_pk AND known.cluster_id > changed.cluster_id
    GROUP BY known.oh_pk
)
SELECT oh_pk, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, count(ah_pk) AS document_count,
       first_value(oh_pk) OVER (PARTITION BY cluster_id ORDER BY document_count DESC, oh_pk) AS survivor_pk
FROM labelled
LEFT JOIN acc_transaction_header ON ah_oh = oh_pk
GROUP BY oh_pk, cluster_id
