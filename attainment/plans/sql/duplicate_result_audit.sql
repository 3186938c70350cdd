SELECT ID, count(*) AS n_rows, count(DISTINCT LoadedAt) AS n_versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM merged_data d WHERE d.ID = m.ID)) AS n_exact_repeats,
       count(DISTINCT (coalesce(CAST(Result AS VARCHAR), '<null>'), coalesce(Usability, '<null>'))) > 1 AS changed,
       min(LoadedAt) AS first_loaded, max(LoadedAt) AS last_loaded
FROM merged_data m GROUP BY ID HAVING count(*) > 1
