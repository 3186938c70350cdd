SELECT bact_pairing, SiteID, count(*) AS n_sample,
       CASE WHEN any_value(limit_value) IS NULL THEN NULL ELSE count_if(ResultValue > limit_value) END AS n_exceed,
       min(CollectionDate) AS first_date, max(CollectionDate) AS last_date
FROM is_gated GROUP BY bact_pairing, SiteID
