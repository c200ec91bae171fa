-- uses: arrivals
-- The bronze rows.
SELECT * EXCLUDE (from_bus) FROM arrivals WHERE NOT from_bus
