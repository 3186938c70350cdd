SELECT bact_pairing, count(*) AS n_sample,
       CASE WHEN any_value(limit_value) IS NULL THEN NULL ELSE count_if(ResultValue > limit_value) END AS n_exceed,
       CASE WHEN any_value(limit_value) IS NULL THEN NULL
            ELSE CAST(count_if(ResultValue > limit_value) AS DOUBLE) / count(*) END AS exceed_rate,
       CASE WHEN any_value(limit_value) IS NULL THEN 'NOT_ASSESSED'
            WHEN CAST(count_if(ResultValue > limit_value) AS DOUBLE) / count(*) >= 0.25 THEN 'FAIL'
            ELSE 'ATTAIN' END AS ASSESSMENT,
       CAST(year(CollectionDate) AS INTEGER) AS year
FROM is_gated GROUP BY bact_pairing, year(CollectionDate)
