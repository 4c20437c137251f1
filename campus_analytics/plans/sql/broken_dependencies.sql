SELECT DISTINCT o.object_id, r.missing_id
FROM catalog_objects o, unnest(o.referenced_ids) AS r(missing_id)
WHERE r.missing_id NOT IN (SELECT object_id FROM catalog_objects)
