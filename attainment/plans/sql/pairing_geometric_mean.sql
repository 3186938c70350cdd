SELECT bact_pairing, count(*) AS n_sample,
       CASE WHEN count_if(ResultValue = 0) > 0 THEN 0.0
            WHEN count_if(ResultValue > 0) > 0
                THEN round(exp(sum(CASE WHEN ResultValue > 0 THEN ln(ResultValue) ELSE 0 END) / count_if(ResultValue > 0)), 6)
       END AS geo_mean,
       min(ResultValue) AS min_value, max(ResultValue) AS max_value
FROM gm_rows GROUP BY bact_pairing
