SELECT ID, StationID, DateSampled, Parameter FROM dated_results WHERE SampleDate IS NULL
