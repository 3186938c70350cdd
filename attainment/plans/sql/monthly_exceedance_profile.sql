SELECT AU, CAST(month_num AS INTEGER) AS month_num, count(*) AS n_sample, coalesce(count_if(ResultValue > limit_value), 0) AS n_exceed
FROM is_rows GROUP BY AU, month_num
