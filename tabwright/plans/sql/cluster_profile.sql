SELECT coalesce(grade, '-1') AS label, count(*) AS n,
  round_even(avg(f01), 2) AS f01,
  round_even(avg(f02), 2) AS f02,
  round_even(avg(f03), 2) AS f03,
  round_even(avg(f04), 2) AS f04,
  round_even(avg(f05), 2) AS f05,
  round_even(avg(f06), 2) AS f06,
  round_even(avg(f07), 2) AS f07,
  round_even(avg(f08), 2) AS f08,
  round_even(avg(f09), 2) AS f09,
  round_even(avg(f10), 2) AS f10
FROM {{raw_measurements}} m GROUP BY ALL
