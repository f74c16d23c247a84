SELECT sample_id, alcohol, malic_acid, ash, alcalinity_of_ash, label, class_name
FROM wine_samples JOIN class_names ON model_name = 'wine' AND class_index = label
WHERE isfinite(alcohol) AND isfinite(malic_acid) AND isfinite(ash) AND isfinite(alcalinity_of_ash)
