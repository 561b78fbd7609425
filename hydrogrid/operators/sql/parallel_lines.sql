-- Bus pairs held by two or more catalog lines, in either orientation.
SELECT least(bus_a, bus_b) AS bus_lo, greatest(bus_a, bus_b) AS bus_hi, count(*) AS lines,
       list_sort(list(id)) AS ids
FROM linesinfo WHERE bus_a IS NOT NULL AND bus_b IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
