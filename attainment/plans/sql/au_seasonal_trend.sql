, trend_samples AS (
    SELECT DISTINCT AU, ID, SampleDate, ResultValue FROM extracted
    WHERE SampleDate IS NOT NULL AND ResultValue IS NOT NULL AND NOT isnan(ResultValue)
),
levels AS (
    SELECT AU, month(SampleDate) AS m, year(SampleDate) AS y, round(median(ResultValue), 6) AS v
    FROM trend_samples GROUP BY ALL
),
level_pairs AS (
    SELECT a.AU, sign(b.v - a.v) AS s, (b.v - a.v) / (b.y - a.y) AS slope
    FROM levels a JOIN levels b ON a.AU = b.AU AND a.m = b.m AND a.y < b.y
),
tied AS (SELECT AU, m, v, count(*) AS t FROM levels GROUP BY ALL),
variances AS (
    SELECT AU, sum((n * (n - 1) * (2 * n + 5) - tie) / 18.0) AS variance
    FROM (SELECT AU, m, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tie FROM tied GROUP BY AU, m) GROUP BY AU
)
SELECT AU, n_pairs, kendall_s, slope,
       CASE WHEN kendall_s = 0 THEN 0.0 ELSE (kendall_s - sign(kendall_s)) / sqrt(variance) END AS z
FROM (SELECT AU, count(*) AS n_pairs, CAST(sum(s) AS BIGINT) AS kendall_s, round(median(slope), 6) AS slope
      FROM level_pairs GROUP BY AU) JOIN variances USING (AU)
