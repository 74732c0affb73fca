-- reading_id values delivered more than once.
SELECT reading_id, min(source_file) AS source_file, min(location) AS location, count(*) AS n_copies
FROM price_intervals GROUP BY reading_id HAVING count(*) >= 2
