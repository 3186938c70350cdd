SELECT CAST(row_number() OVER (ORDER BY exceed_rate DESC, n_exceed DESC, bact_pairing) AS INTEGER) AS rank,
       bact_pairing, n_sample, n_exceed, exceed_rate, ASSESSMENT
FROM is_verdicts WHERE exceed_rate IS NOT NULL
ORDER BY exceed_rate DESC, n_exceed DESC, bact_pairing
LIMIT 10
