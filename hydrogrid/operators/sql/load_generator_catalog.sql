-- The generator key catalog as stored.
SELECT cen_id, cen_name FROM centrales
