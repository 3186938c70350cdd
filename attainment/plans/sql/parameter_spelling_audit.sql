SELECT Parameter, count(*) AS n_rows, count_if(Usability = 'USE') AS n_usable,
       Parameter = 'Escherichia coli' AS is_canonical
FROM current_results
WHERE lower(regexp_replace(trim(Parameter), '\s+', ' ', 'g')) IN ('escherichia coli', 'e. coli')
GROUP BY Parameter
