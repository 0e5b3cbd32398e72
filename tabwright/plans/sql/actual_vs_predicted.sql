WITH p AS {{income_rule}}
SELECT p.*, (SELECT least(min(actual), min(predicted)) FROM p) AS lo, (SELECT greatest(max(actual), max(predicted)) FROM p) AS hi FROM p
