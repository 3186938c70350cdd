SELECT bact_pairing, count(DISTINCT CAST(CollectionDate AS DATE) - back) AS exceedance_days
FROM (SELECT DISTINCT bact_pairing, CollectionDate FROM gm_verdicts WHERE window_verdict = 'FAIL'),
     (SELECT CAST(unnest(range(0, 31)) AS INTEGER) AS back)
GROUP BY bact_pairing
