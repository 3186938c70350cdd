SELECT s.StationType, count(*) AS n_stations, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_results,
       coalesce(s.StationType IN ('River/Stream', 'Lake/Reservoir', 'LAKES'), false) AS is_method_value
FROM site_types s
LEFT JOIN (SELECT StationID, count(*) AS n FROM current_results
           WHERE Parameter = 'Escherichia coli' AND Usability = 'USE' GROUP BY StationID) c
  ON c.StationID = s.StationID
GROUP BY s.StationType
