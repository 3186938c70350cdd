SELECT ID, StationID,
       StationID NOT IN (SELECT StationID FROM merged_sites) AS missing_site,
       StationID NOT IN (SELECT StationID FROM au_information) AS missing_au
FROM current_results
WHERE StationID NOT IN (SELECT StationID FROM merged_sites) OR StationID NOT IN (SELECT StationID FROM au_information)
