SELECT split, id, pieces[1] AS release_month, pieces[2] AS release_day, release_year,
    (isodow(released) - 1)::INTEGER AS release_dayofweek, quarter(released)::INTEGER AS release_quarter
FROM (SELECT *, try(make_date(release_year, pieces[1], pieces[2])) AS released FROM dated_films)
