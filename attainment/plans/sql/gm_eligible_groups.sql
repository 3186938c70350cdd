SELECT bact_pairing, n_sample FROM gm_eligible
