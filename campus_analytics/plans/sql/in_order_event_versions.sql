WITH e AS (SELECT DISTINCT event_id, entity_id, op, payload, changed_at, received_at FROM app_events),
j AS (SELECT *, lower(trim(op, ' ')) AS nop,
             (payload IS NOT NULL AND substr(ltrim(payload, ' 	

'), 1, 1) IN ('{', '[') AND json_valid(payload) AND NOT regexp_matches(payload, ',[ \t\n\r]*[\]}]')) AS ok
      FROM e),
v AS (SELECT event_id, entity_id, nop AS op, payload, changed_at, received_at FROM j
WHERE (nop = 'upsert' AND ok) OR (nop = 'delete' AND (payload IS NULL OR ok))),
o AS (SELECT *, max(changed_at) OVER (PARTITION BY entity_id ORDER BY received_at, event_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM v),
c AS (SELECT * FROM o WHERE prior IS NULL OR changed_at > prior),
n AS (SELECT *, lead(changed_at) OVER (PARTITION BY entity_id ORDER BY changed_at) AS next_change FROM c)
SELECT entity_id, event_id, payload, changed_at AS valid_from,
       coalesce(next_change, TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to
FROM n WHERE op = 'upsert'
