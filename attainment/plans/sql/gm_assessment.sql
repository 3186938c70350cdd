SELECT bact_pairing, ASSESSMENT, 'GM' AS method FROM gm_pairing_verdicts
