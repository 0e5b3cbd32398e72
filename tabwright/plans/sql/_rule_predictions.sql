SELECT application_id, received_at, defaulted AS actual,
       CASE WHEN debt_ratio > 0.5 THEN 'yes' ELSE 'no' END AS predicted,
       coalesce(debt_ratio, 0.0) AS score
FROM {{cleaned_applications}} c
