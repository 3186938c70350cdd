SELECT cycle, CAST(day AS DATE) AS day,
       strftime(day, '%b') || '-' || CAST(day(day) AS VARCHAR) AS month_day,
       CASE WHEN month(day) BETWEEN 5 AND 9 THEN 'PRIMARY' ELSE 'SECONDARY' END AS bact_season,
       CASE WHEN month(day) BETWEEN 5 AND 9 THEN 'Primary' || CAST(year(day) - year(por_start) + 1 AS VARCHAR)
            WHEN month(day) < 5 THEN 'Secondary' || CAST(year(day) - year(por_start) + 1 AS VARCHAR)
            ELSE 'Secondary' || CAST(year(day) - year(por_start) + 2 AS VARCHAR) END AS bact_spec_season
FROM (SELECT cycle, por_start, unnest(generate_series(CAST(por_start AS TIMESTAMP), CAST(por_end AS TIMESTAMP), INTERVAL 1 DAY)) AS day
      FROM assessment_cycles)
