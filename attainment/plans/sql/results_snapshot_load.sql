SELECT ID, StationID, SampleDate, Parameter, CASE WHEN isnan(Result) THEN NULL ELSE Result END AS Result,
       Qualifier, Unit, Usability, LoadedAt, Comments
FROM dated_results WHERE SampleDate IS NOT NULL
