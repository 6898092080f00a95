SELECT * FROM {{hourly_borrowers}} WHERE circdate >= '2018-01-01' AND circdate < '2019-01-07'
