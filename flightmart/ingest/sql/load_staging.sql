-- uses: loaded_lines
SELECT * EXCLUDE (file_name) FROM loaded_lines
