SELECT bact_pairing, window_end, n_in_window,
       CASE WHEN w_zero > 0 THEN 0.0 WHEN w_pos > 0 THEN round(exp(w_log / w_pos), 6) END AS roll_geo,
       CASE WHEN (CASE WHEN w_zero > 0 THEN 0.0 WHEN w_pos > 0 THEN round(exp(w_log / w_pos), 6) END)
                 >= CASE WHEN bact_season = 'PRIMARY' THEN 126.0 ELSE 630.0 END THEN 'FAIL' ELSE 'ATTAIN' END
           AS window_verdict
FROM (
    SELECT p.bact_pairing, p.bact_season, CAST(d.day AS DATE) AS window_end,
           count(r.ID) AS n_in_window,
           count_if(r.ResultValue = 0) AS w_zero,
           count_if(r.ResultValue > 0) AS w_pos,
           sum(CASE WHEN r.ResultValue > 0 THEN ln(r.ResultValue) ELSE 0 END) AS w_log
    FROM (SELECT bact_pairing, any_value(bact_season) AS bact_season, min(CollectionDate) AS first_day,
                 max(CollectionDate) AS last_day
          FROM gm_rows WHERE bact_pairing IN (SELECT bact_pairing FROM gm_eligible) GROUP BY bact_pairing) p
    CROSS JOIN LATERAL (SELECT unnest(generate_series(p.first_day, p.last_day, INTERVAL 1 DAY)) AS day) d
    JOIN gm_rows r ON r.bact_pairing = p.bact_pairing
                  AND r.CollectionDate BETWEEN CAST(d.day AS DATE) - 30 AND CAST(d.day AS DATE)
    GROUP BY p.bact_pairing, p.bact_season, d.day
    HAVING count(r.ID) >= 5
)
