, readings AS (
    SELECT ID, StationID, SampleDate, Parameter, Result FROM dated_results
    WHERE Usability = 'USE' AND SampleDate IS NOT NULL AND Result IS NOT NULL AND NOT isnan(Result)
),
looked_back AS (
    SELECT s.ID, r.Parameter, r.Result, CAST(date_diff('day', r.SampleDate, s.SampleDate) AS INTEGER) AS days,
           row_number() OVER (PARTITION BY s.ID, r.Parameter ORDER BY r.SampleDate DESC, r.ID DESC) AS place
    FROM readings s JOIN readings r ON r.StationID = s.StationID AND r.SampleDate BETWEEN s.SampleDate - 7 AND s.SampleDate
    WHERE s.Parameter = 'Escherichia coli' AND r.Parameter IN ('Turbidity', 'Water Temperature')
)
SELECT s.ID, s.StationID, s.SampleDate AS sample_date, s.Result AS e_coli, t.Result AS turbidity, t.days AS turbidity_days,
       w.Result AS water_temp, w.days AS water_temp_days
FROM readings s
LEFT JOIN looked_back t ON t.ID = s.ID AND t.place = 1 AND t.Parameter = 'Turbidity'
LEFT JOIN looked_back w ON w.ID = s.ID AND w.place = 1 AND w.Parameter = 'Water Temperature'
WHERE s.Parameter = 'Escherichia coli'
