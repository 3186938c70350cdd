SELECT AU, count(*) AS n_verdicts, count_if(ASSESSMENT = 'FAIL') AS n_fail,
       CASE WHEN count_if(ASSESSMENT = 'FAIL') > 0 THEN 'FAIL'
            WHEN count_if(ASSESSMENT = 'ATTAIN') > 0 THEN 'ATTAIN' ELSE 'NOT_ASSESSED' END AS status
FROM final_rows GROUP BY AU
