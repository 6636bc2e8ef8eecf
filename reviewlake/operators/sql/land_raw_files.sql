WITH landable AS (
  SELECT * FROM landing_lines
  WHERE suffix(file_name, '.jsonl') OR suffix(file_name, '.jsonl.gz') OR suffix(file_name, '.json.gz')),
latest AS (SELECT file_name, max(landed_at) AS landed_at FROM landable GROUP BY file_name)
SELECT l.file_name, l.landed_at, l.line_no, l.line FROM landable l JOIN latest USING (file_name, landed_at)
