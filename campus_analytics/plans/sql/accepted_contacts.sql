WITH v AS (
  SELECT contact_id, email, phone FROM contacts
  WHERE coalesce(length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0) <= 120
    AND coalesce(length(phone), 0) <= 20)
SELECT v.* FROM v WHERE v.email IS NULL OR NOT EXISTS (
  SELECT 1 FROM v w WHERE w.email IS NOT NULL AND lower(rtrim(w.email, ' ')) = lower(rtrim(v.email, ' '))
                      AND w.contact_id < v.contact_id)
