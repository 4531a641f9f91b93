SELECT * FROM stg_flights WHERE least(depdelay, arrdelay) < -150
