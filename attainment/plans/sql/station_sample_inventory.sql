SELECT StationID, Parameter, count(*) AS n_rows, count_if(Usability = 'USE') AS n_usable,
       count_if(SampleDate IS NULL) AS n_bad_date, min(SampleDate) AS first_date, max(SampleDate) AS last_date
FROM dated_results GROUP BY StationID, Parameter
