-- Line results with the label and name cleaned.
SELECT replace(Hidro, ' ', '') AS Hidro, time, TipoEtapa, id, replace(LinName, ' ', '') AS LinName, bus_a,
       bus_b, LinFluP, LinFluE, capacity, LinUso, LinPerP, LinPerE, LinPer2P, LinPer2E, LinITP, LinITE, src_pos
FROM plplin
