-- uses: landed_facts
SELECT * FROM landed_facts
