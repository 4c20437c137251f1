SELECT DISTINCT event_id,
  CASE WHEN payload IS NULL THEN NULL
       ELSE substr(ltrim(payload, ' 	

'), 1, 1) IN ('{', '[') AND coalesce(json_valid(payload) AND NOT regexp_matches(payload, ',[ \t\n\r]*[\]}]'), false) END AS is_json
FROM app_events
