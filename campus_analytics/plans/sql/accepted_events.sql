WITH e AS (SELECT DISTINCT event_id, entity_id, op, payload, changed_at, received_at FROM app_events),
j AS (SELECT *, lower(trim(op, ' ')) AS nop,
             (payload IS NOT NULL AND substr(ltrim(payload, ' 	

'), 1, 1) IN ('{', '[') AND json_valid(payload) AND NOT regexp_matches(payload, ',[ \t\n\r]*[\]}]')) AS ok
      FROM e)
SELECT event_id, entity_id, nop AS op, payload, changed_at, received_at FROM j
WHERE (nop = 'upsert' AND ok) OR (nop = 'delete' AND (payload IS NULL OR ok))
