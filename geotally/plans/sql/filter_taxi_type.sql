-- Archive trips tagged exactly yellow or green.
SELECT * FROM trips WHERE taxi_type IN ('yellow', 'green')
