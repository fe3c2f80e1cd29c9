SELECT id, name, year, rank FROM movies WHERE id = 1234
