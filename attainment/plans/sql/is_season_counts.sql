SELECT bact_spec_season, bact_pairing, count(*) AS n_sample FROM is_gated GROUP BY bact_spec_season, bact_pairing
