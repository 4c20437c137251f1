SELECT p.program_id, p.program_name FROM programs p
WHERE length(p.program_name) + length(regexp_replace(p.program_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 80
  AND NOT EXISTS (SELECT 1 FROM programs q WHERE lower(rtrim(q.program_name, ' ')) = lower(rtrim(p.program_name, ' '))
                  AND q.program_id < p.program_id)
