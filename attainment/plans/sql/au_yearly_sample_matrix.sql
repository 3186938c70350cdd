SELECT AU,
       count_if(year(SampleDate) = 2012) AS y2012, count_if(year(SampleDate) = 2013) AS y2013,
       count_if(year(SampleDate) = 2014) AS y2014, count_if(year(SampleDate) = 2015) AS y2015,
       count_if(year(SampleDate) = 2016) AS y2016, count_if(year(SampleDate) = 2017) AS y2017,
       count_if(year(SampleDate) = 2018) AS y2018, count_if(year(SampleDate) = 2019) AS y2019,
       count_if(year(SampleDate) = 2020) AS y2020, count_if(year(SampleDate) = 2021) AS y2021,
       count_if(year(SampleDate) = 2022) AS y2022, count_if(year(SampleDate) = 2023) AS y2023,
       count_if(year(SampleDate) = 2024) AS y2024, count(*) AS total
FROM extracted WHERE SampleDate IS NOT NULL GROUP BY AU
