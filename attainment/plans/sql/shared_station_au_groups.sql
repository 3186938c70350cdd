SELECT src AS AU, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM unit_reach GROUP BY src
