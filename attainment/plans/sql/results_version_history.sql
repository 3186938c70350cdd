SELECT * EXCLUDE (before), CASE WHEN version > 1 THEN concat_ws(',',
       CASE WHEN StationID IS DISTINCT FROM before.StationID THEN 'StationID' END,
       CASE WHEN DateSampled IS DISTINCT FROM before.DateSampled THEN 'DateSampled' END,
       CASE WHEN Parameter IS DISTINCT FROM before.Parameter THEN 'Parameter' END,
       CASE WHEN Result IS DISTINCT FROM before.Result THEN 'Result' END,
       CASE WHEN Qualifier IS DISTINCT FROM before.Qualifier THEN 'Qualifier' END,
       CASE WHEN Unit IS DISTINCT FROM before.Unit THEN 'Unit' END,
       CASE WHEN Usability IS DISTINCT FROM before.Usability THEN 'Usability' END,
       CASE WHEN Comments IS DISTINCT FROM before.Comments THEN 'Comments' END) END AS changed_columns
FROM (
    SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(LoadedAt) OVER w AS valid_to, lag(v) OVER w AS before
    FROM (SELECT DISTINCT * FROM merged_data) AS v WINDOW w AS (PARTITION BY ID ORDER BY LoadedAt)
)
