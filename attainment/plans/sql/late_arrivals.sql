SELECT ID, StationID, Parameter, SampleDate AS sample_date, LoadedAt,
       CAST(date_diff('day', SampleDate, CAST(timezone('UTC', LoadedAt) AS DATE)) AS INTEGER) AS delay_days
FROM dated_results
WHERE SampleDate IS NOT NULL AND date_diff('day', SampleDate, CAST(timezone('UTC', LoadedAt) AS DATE)) > 180
