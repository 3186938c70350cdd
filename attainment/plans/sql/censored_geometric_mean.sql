, censored_rows AS (
    SELECT g.bact_pairing, coalesce(r.Qualifier = '<', false) AS below, g.ResultValue AS v,
           g.ResultValue > 0 OR (g.ResultValue = 0 AND NOT coalesce(r.Qualifier = '<', false)) AS usable
    FROM gm_rows g JOIN current_results r USING (ID)
),
-- Per measured level: the samples measured there, and all that lie at or below it.
measured_levels AS (
    SELECT m.bact_pairing, m.v, m.n, count(*) AS n_left
    FROM (SELECT bact_pairing, v, count(*) AS n FROM censored_rows WHERE usable AND NOT below GROUP BY ALL) m
    JOIN censored_rows o ON o.bact_pairing = m.bact_pairing AND o.usable AND o.v <= m.v
    GROUP BY ALL
),
-- Share of results at each measured level, and below all of them.
level_shares AS (
    SELECT m.bact_pairing, m.v, coalesce(product(1 - h.n / h.n_left), 1) * any_value(m.n / m.n_left) AS share, false AS beneath
    FROM measured_levels m LEFT JOIN measured_levels h ON h.bact_pairing = m.bact_pairing AND h.v > m.v
    GROUP BY m.bact_pairing, m.v
    UNION ALL
    SELECT c.bact_pairing, c.lowest, coalesce(m.rest, 1), true
    FROM (SELECT bact_pairing, min(v) AS lowest FROM censored_rows WHERE usable AND below GROUP BY ALL) c
    LEFT JOIN (SELECT bact_pairing, product(1 - n / n_left) AS rest FROM measured_levels GROUP BY ALL) m USING (bact_pairing)
),
censored_totals AS (
    SELECT bact_pairing, count(*) AS n_sample, CAST(count_if(below) AS BIGINT) AS n_below, count_if(usable AND v = 0) AS n_zero,
           avg(CASE WHEN usable AND v > 0 THEN ln(v) END) AS at_limits
    FROM censored_rows GROUP BY ALL
),
censored_means AS (
    SELECT bact_pairing, sum(CASE WHEN v > 0 THEN share * ln(v) END) AS log_mean, sum(CASE WHEN beneath THEN share ELSE 0 END) AS rest
    FROM level_shares GROUP BY ALL
)
SELECT bact_pairing, n_sample, n_below, round(rest, 6) AS share_below,
       CASE WHEN n_zero > 0 THEN 0.0 ELSE round(exp(log_mean), 6) END AS geo_mean,
       CASE WHEN n_zero > 0 THEN 0.0 ELSE round(exp(at_limits), 6) END AS geo_mean_at_limits
FROM censored_totals LEFT JOIN censored_means USING (bact_pairing)
