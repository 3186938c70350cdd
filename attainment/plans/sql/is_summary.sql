SELECT bact_pairing, n_sample, n_exceed, exceed_rate, ASSESSMENT FROM is_verdicts
