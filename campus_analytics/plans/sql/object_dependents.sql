SELECT o.object_id, o.schema_name AS referencing_schema, o.object_name AS referencing_object
FROM catalog_objects o
WHERE list_contains(o.referenced_ids,
  (SELECT object_id FROM catalog_objects WHERE schema_name = 'academic' AND object_name = 'enrollments'))
