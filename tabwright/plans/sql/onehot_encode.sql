SELECT application_id,
  CAST(coalesce(employment = 'retired', false) AS DOUBLE) AS employment_retired,
  CAST(coalesce(employment = 'salaried', false) AS DOUBLE) AS employment_salaried,
  CAST(coalesce(employment = 'self_employed', false) AS DOUBLE) AS employment_self_employed,
  CAST(coalesce(employment = 'student', false) AS DOUBLE) AS employment_student,
  CAST(coalesce(employment = 'unemployed', false) AS DOUBLE) AS employment_unemployed,
  CAST(coalesce(home_owner = false, false) AS DOUBLE) AS home_owner_False,
  CAST(coalesce(home_owner = true, false) AS DOUBLE) AS home_owner_True
FROM new_applications
