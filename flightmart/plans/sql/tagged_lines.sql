-- uses: loaded_lines
-- Loaded rows whose ids carry their file's name through the conversion to facts.
SELECT * REPLACE (transactionid || '@' || file_name AS transactionid) FROM loaded_lines
