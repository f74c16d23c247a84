-- One row per wine sample and served feature whose value is finite.
SELECT sample_id, label, feature, value
FROM (UNPIVOT wine_samples ON alcohol, malic_acid, ash, alcalinity_of_ash
      INTO NAME feature VALUE value)
WHERE isfinite(value)
