-- Positive COPD rate within rule-defined subgroups (text trimmed, case-insensitive).
WITH g AS (
    SELECT 'smoker' AS subgroup, coalesce(lower(trim(smoking)) = 'current', false) AS inside, copd FROM patients
    UNION ALL SELECT 'male', coalesce(upper(trim(sex)) = 'M', false), copd FROM patients
    UNION ALL SELECT 'age_60_plus', coalesce(age BETWEEN 60 AND 120, false), copd FROM patients
    UNION ALL SELECT 'abnormal_xray', coalesce(lower(trim(chest_xray)) = 'abnormal', false), copd FROM patients
    UNION ALL SELECT 'on_medication', medication IS NOT NULL, copd FROM patients
)
SELECT subgroup, count(*) FILTER (WHERE inside) AS patients,
       count(*) FILTER (WHERE inside AND copd = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE inside) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE inside AND copd = 1) / count(*) FILTER (WHERE inside) END AS rate
FROM g GROUP BY subgroup
