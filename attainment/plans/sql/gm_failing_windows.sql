SELECT bact_pairing, ID, CollectionDate, n_in_window, roll_geo FROM gm_verdicts WHERE window_verdict = 'FAIL'
