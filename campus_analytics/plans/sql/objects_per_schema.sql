SELECT schema_name, object_type, count(*)::BIGINT AS total FROM catalog_objects
GROUP BY 1, 2 ORDER BY 1, 2
