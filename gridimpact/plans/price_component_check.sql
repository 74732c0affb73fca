-- Readings whose LMP is not the sum of energy, congestion and loss.
SELECT DISTINCT reading_id, location, lmp, energy + congestion + loss AS component_sum, lmp - (energy + congestion + loss) AS gap
FROM price_intervals
WHERE lmp IS NOT NULL AND energy IS NOT NULL AND congestion IS NOT NULL AND loss IS NOT NULL
  AND NOT isnan(lmp) AND NOT isnan(energy) AND NOT isnan(congestion) AND NOT isnan(loss)
  AND abs(lmp - (energy + congestion + loss)) > 0.0001
