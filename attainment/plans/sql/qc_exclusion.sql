SELECT * FROM period_rows
WHERE AU NOT IN (SELECT split_part(Pollutant_Pairs, '-', 1) FROM qc_failures
                 WHERE split_part(Pollutant_Pairs, '-', 2) = 'E. coli')
