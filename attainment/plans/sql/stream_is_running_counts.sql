SELECT bact_pairing, count(*) AS n_sample,
       CASE WHEN any_value(limit_value) IS NULL THEN NULL ELSE count_if(ResultValue > limit_value) END AS n_exceed
FROM is_rows GROUP BY bact_pairing
