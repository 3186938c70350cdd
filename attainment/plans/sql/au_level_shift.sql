, shift_levels AS (
    SELECT AU, month(SampleDate) AS m, year(SampleDate) AS y, round(median(ResultValue), 6) AS v
    FROM (SELECT DISTINCT AU, ID, SampleDate, ResultValue FROM extracted
          WHERE SampleDate IS NOT NULL AND ResultValue IS NOT NULL AND NOT isnan(ResultValue))
    GROUP BY ALL
),
shift_values AS (
    SELECT AU, make_date(y, m, 1) AS day, round(v - middle, 6) AS v, row_number() OVER (PARTITION BY AU ORDER BY y, m) AS t
    FROM shift_levels JOIN (SELECT AU, m, median(v) AS middle FROM shift_levels GROUP BY AU, m HAVING count(*) > 1) USING (AU, m)
),
splits AS (
    SELECT s.AU, s.t, CAST(sum(sign(b.v - a.v)) AS BIGINT) AS u
    FROM shift_values s JOIN shift_values a ON a.AU = s.AU AND a.t <= s.t JOIN shift_values b ON b.AU = s.AU AND b.t > s.t
    GROUP BY s.AU, s.t
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY AU ORDER BY abs(u) DESC, t) AS place FROM splits) WHERE place = 1)
SELECT AU, n AS n_months, day AS shift_month, u, least(1.0, 2 * exp(-6.0 * u * u / (n ** 3 + n ** 2))) AS p_value
FROM best JOIN (SELECT AU, count(*) AS n FROM shift_values GROUP BY AU) USING (AU)
JOIN (SELECT AU, day, t - 1 AS t FROM shift_values) USING (AU, t)
