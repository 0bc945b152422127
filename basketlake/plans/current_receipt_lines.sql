-- Current version of every sales line: greatest loaded_at per line_id.
SELECT * FROM receipt_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
