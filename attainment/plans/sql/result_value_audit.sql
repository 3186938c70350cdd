SELECT * FROM (
    SELECT StationID, count_if(Result IS NULL) AS n_null, count_if(isnan(Result)) AS n_nan,
           count_if(NOT isnan(Result) AND Result = 0) AS n_zero, count_if(NOT isnan(Result) AND Result < 0) AS n_negative,
           count_if(NOT isnan(Result) AND Result > 2419.6) AS n_over_range, count(*) AS n_total
    FROM current_results WHERE Parameter = 'Escherichia coli' GROUP BY StationID
) WHERE n_null + n_nan + n_zero + n_negative + n_over_range > 0
