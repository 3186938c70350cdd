SELECT AU, listed, n_fail,
       CASE WHEN n_fail > 0 AND NOT listed THEN 'NEW_FAILURE'
            WHEN n_fail > 0 THEN 'STILL_FAILING'
            WHEN listed AND n_verdicts > 0 THEN 'DELIST_CANDIDATE'
            ELSE 'NO_DATA' END AS status
FROM (
    SELECT coalesce(f.AU, p.unit) AS AU, p.unit IS NOT NULL AS listed, coalesce(f.n_fail, 0) AS n_fail,
           coalesce(f.n_verdicts, 0) AS n_verdicts
    FROM (SELECT upper(trim(AU)) AS AU, count(*) AS n_verdicts, count_if(ASSESSMENT = 'FAIL') AS n_fail
          FROM final_rows GROUP BY upper(trim(AU))) f
    FULL OUTER JOIN prior_units p ON f.AU = p.unit
) WHERE n_fail > 0 OR listed
