SELECT AU, SiteID, SiteType, CollectionDate, Parameter, ResultValue, WS_SQMI, ORW, ID, Usability,
       month_num, month_day, bact_season, bact_pairing, CAST(lag AS INTEGER) AS lag,
       CASE WHEN lag <= 30 THEN
           CASE WHEN f_zero > 0 THEN 0.0 WHEN f_pos > 0 THEN round(exp(f_log / f_pos), 6) END
       END AS roll_geo_5
FROM (
    SELECT *,
        count_if(ResultValue = 0) OVER w AS f_zero,
        count_if(ResultValue > 0) OVER w AS f_pos,
        sum(CASE WHEN ResultValue > 0 THEN ln(ResultValue) ELSE 0 END) OVER w AS f_log
    FROM gm_span
    WINDOW w AS (PARTITION BY bact_pairing ORDER BY CollectionDate, ID ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
