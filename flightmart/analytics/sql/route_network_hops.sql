-- uses: fact_flights
WITH RECURSIVE links AS (
    SELECT DISTINCT airline, origairport, destairport
    FROM fact_flights
    WHERE cancelled = 0 AND airline IS NOT NULL AND origairport <> destairport
), journeys (airline, origairport, destairport, legs) USING KEY (airline, origairport, destairport) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT so_far.airline, so_far.origairport, onward.destairport, so_far.legs + 1
    FROM journeys AS so_far
    JOIN links AS onward ON onward.airline = so_far.airline AND onward.origairport = so_far.destairport
    ANTI JOIN recurring.journeys AS known ON known.airline = so_far.airline
        AND known.origairport = so_far.origairport AND known.destairport = onward.destairport
    WHERE so_far.origairport <> onward.destairport
)
SELECT * FROM journeys
