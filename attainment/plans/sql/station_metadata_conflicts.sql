SELECT coalesce(t.StationID, a.StationID) AS StationID, coalesce(t.n, 0) AS n_site_types, coalesce(a.n, 0) AS n_aus
FROM (SELECT StationID, count(*) AS n FROM site_types GROUP BY StationID) t
FULL OUTER JOIN (SELECT StationID, count(DISTINCT AU) AS n FROM au_information GROUP BY StationID) a
  ON t.StationID = a.StationID
WHERE coalesce(t.n, 0) > 1 OR coalesce(a.n, 0) > 1
