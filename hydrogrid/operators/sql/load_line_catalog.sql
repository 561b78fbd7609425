-- The line key catalog as stored.
SELECT lin_id, LinName FROM lineas
