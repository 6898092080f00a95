SELECT year(circdate)::INT AS year, *
FROM {{hourly_borrowers}}
WHERE circdate IN ('2018-12-29', '2018-12-31', '2019-01-02')
