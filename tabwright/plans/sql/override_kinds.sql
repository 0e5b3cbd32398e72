SELECT application_id, received_at,
  CASE WHEN regexp_full_match(credit_score_txt, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
       THEN CAST(regexp_extract(credit_score_txt, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AS DOUBLE) END AS credit_score_txt,
  CAST(n_dependents AS VARCHAR) AS n_dependents, employment, branch_code
FROM applications
