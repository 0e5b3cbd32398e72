WITH b AS {{cleaned_applications}},
n AS (SELECT DISTINCT * REPLACE (
  CASE WHEN NOT isnan(annual_income) THEN annual_income END AS annual_income,
  CASE WHEN NOT isnan(debt_ratio) THEN debt_ratio END AS debt_ratio,
  CASE WHEN regexp_full_match(credit_score_txt, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
       THEN CAST(regexp_extract(credit_score_txt, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AS DOUBLE) END AS credit_score_txt)
  FROM new_applications),
num AS (
  SELECT 0 AS side, feature, v FROM (SELECT unnest(['age', 'annual_income', 'credit_score_txt', 'n_dependents', 'debt_ratio', 'term_months']) AS feature,
    unnest([age, annual_income, credit_score_txt, n_dependents, debt_ratio, term_months]::DOUBLE[]) AS v FROM b)
  UNION ALL
  SELECT 1, feature, v FROM (SELECT unnest(['age', 'annual_income', 'credit_score_txt', 'n_dependents', 'debt_ratio', 'term_months']) AS feature,
    unnest([age, annual_income, credit_score_txt, n_dependents, debt_ratio, term_months]::DOUBLE[]) AS v FROM n)),
cat AS (
  SELECT 0 AS side, feature, v FROM (SELECT unnest(['branch_code', 'channel', 'employment', 'employer_sector', 'home_owner']) AS feature,
    unnest([branch_code, channel, employment, employer_sector, home_owner::VARCHAR]) AS v FROM b)
  UNION ALL
  SELECT 1, feature, v FROM (SELECT unnest(['branch_code', 'channel', 'employment', 'employer_sector', 'home_owner']) AS feature,
    unnest([branch_code, channel, employment, employer_sector, home_owner::VARCHAR]) AS v FROM n)),
missing AS (
  SELECT feature, 1 - count(v) FILTER (side = 0) / count(*) FILTER (side = 0) AS missing_before,
         1 - count(v) FILTER (side = 1) / count(*) FILTER (side = 1) AS missing_now
  FROM (SELECT side, feature, v::VARCHAR AS v FROM num UNION ALL SELECT * FROM cat) GROUP BY feature),
steps AS (
  SELECT feature, v, sum(count(*) FILTER (side = 0)) OVER w AS cb, sum(count(*) FILTER (side = 1)) OVER w AS cn
  FROM num WHERE v IS NOT NULL GROUP BY feature, v WINDOW w AS (PARTITION BY feature ORDER BY v)),
per_value AS (
  SELECT feature, v, count(*) FILTER (side = 0) AS cb, count(*) FILTER (side = 1) AS cn FROM cat WHERE v IS NOT NULL GROUP BY feature, v),
shift AS (
  SELECT feature, max(abs(cb / tb - cn / tn)) AS shift, NULL::BIGINT AS unseen_rows
  FROM (SELECT *, max(cb) OVER (PARTITION BY feature) AS tb, max(cn) OVER (PARTITION BY feature) AS tn FROM steps) GROUP BY feature
  UNION ALL
  SELECT feature, sum(abs(cb / tb - cn / tn)) / 2, CAST(coalesce(sum(cn) FILTER (cb = 0), 0) AS BIGINT)
  FROM (SELECT *, sum(cb) OVER (PARTITION BY feature) AS tb, sum(cn) OVER (PARTITION BY feature) AS tn FROM per_value) GROUP BY feature)
SELECT feature, missing_before, missing_now, shift, unseen_rows FROM missing JOIN shift USING (feature)
