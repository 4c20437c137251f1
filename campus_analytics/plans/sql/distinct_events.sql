SELECT DISTINCT event_id, entity_id, op, payload, changed_at, received_at FROM app_events
