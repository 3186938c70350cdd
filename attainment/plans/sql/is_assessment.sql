SELECT bact_pairing, ASSESSMENT, 'IS' AS method FROM is_verdicts
