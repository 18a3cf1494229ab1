-- Numeric manifest features over the labelled joined rows (values neither null nor NaN).
-- Features whose bias-corrected excess kurtosis lies strictly outside [-2, 2].
WITH labelled AS (
  SELECT t.*, i.* EXCLUDE (transaction_id)
  FROM txn_train t JOIN txn_identity i USING (transaction_id)
  WHERE t.is_fraud IN (0, 1)
), numeric_values AS (
  UNPIVOT (SELECT
    CAST(txn_dt AS DOUBLE) AS txn_dt, CAST(amount AS DOUBLE) AS amount,
    CAST(card1 AS DOUBLE) AS card1, CAST(card2 AS DOUBLE) AS card2, CAST(card3 AS DOUBLE) AS card3,
    CAST(card5 AS DOUBLE) AS card5, CAST(c1 AS DOUBLE) AS c1, CAST(c3 AS DOUBLE) AS c3,
    CAST(c8 AS DOUBLE) AS c8, CAST(d1 AS DOUBLE) AS d1, CAST(d10 AS DOUBLE) AS d10,
    CAST(v2 AS DOUBLE) AS v2, CAST(v6 AS DOUBLE) AS v6, CAST(v10 AS DOUBLE) AS v10,
    CAST(v14 AS DOUBLE) AS v14, CAST(v18 AS DOUBLE) AS v18, CAST(v22 AS DOUBLE) AS v22,
    CAST(v26 AS DOUBLE) AS v26, CAST(v30 AS DOUBLE) AS v30, CAST(v34 AS DOUBLE) AS v34,
    CAST(v38 AS DOUBLE) AS v38, CAST(v42 AS DOUBLE) AS v42, CAST(v46 AS DOUBLE) AS v46,
    CAST(v50 AS DOUBLE) AS v50, CAST(v54 AS DOUBLE) AS v54, CAST(v58 AS DOUBLE) AS v58,
    CAST(v62 AS DOUBLE) AS v62, CAST(v66 AS DOUBLE) AS v66, CAST(v70 AS DOUBLE) AS v70,
    CAST(v74 AS DOUBLE) AS v74, CAST(v78 AS DOUBLE) AS v78, CAST(v82 AS DOUBLE) AS v82,
    CAST(v86 AS DOUBLE) AS v86, CAST(v90 AS DOUBLE) AS v90, CAST(v94 AS DOUBLE) AS v94,
    CAST(v98 AS DOUBLE) AS v98, CAST(v102 AS DOUBLE) AS v102, CAST(v106 AS DOUBLE) AS v106,
    CAST(v110 AS DOUBLE) AS v110, CAST(v114 AS DOUBLE) AS v114, CAST(v118 AS DOUBLE) AS v118,
    CAST(v122 AS DOUBLE) AS v122, CAST(v126 AS DOUBLE) AS v126, CAST(v130 AS DOUBLE) AS v130,
    CAST(v134 AS DOUBLE) AS v134, CAST(v138 AS DOUBLE) AS v138, CAST(id_01 AS DOUBLE) AS id_01,
    CAST(id_02 AS DOUBLE) AS id_02, CAST(id_05 AS DOUBLE) AS id_05, CAST(id_06 AS DOUBLE) AS id_06,
    CAST(id_11 AS DOUBLE) AS id_11, CAST(id_13 AS DOUBLE) AS id_13, CAST(id_17 AS DOUBLE) AS id_17,
    CAST(id_19 AS DOUBLE) AS id_19, CAST(id_20 AS DOUBLE) AS id_20
  FROM labelled)
  ON COLUMNS(*) INTO NAME feature_name VALUE v
), numeric_stats AS (
  SELECT feature_name, count(*) AS n, avg(v) AS mean_value, var_pop(v) AS m2, kurtosis(v) AS g
  FROM numeric_values WHERE NOT isnan(v) GROUP BY feature_name
), numeric_features AS (
  SELECT manifest_pos, feature_name FROM feature_manifest WHERE feature_name IN (
    'txn_dt', 'amount', 'card1', 'card2', 'card3', 'card5', 'c1', 'c3', 'c8', 'd1', 'd10', 'v2',
    'v6', 'v10', 'v14', 'v18', 'v22', 'v26', 'v30', 'v34', 'v38', 'v42', 'v46', 'v50', 'v54',
    'v58', 'v62', 'v66', 'v70', 'v74', 'v78', 'v82', 'v86', 'v90', 'v94', 'v98', 'v102', 'v106',
    'v110', 'v114', 'v118', 'v122', 'v126', 'v130', 'v134', 'v138', 'id_01', 'id_02', 'id_05',
    'id_06', 'id_11', 'id_13', 'id_17', 'id_19', 'id_20')), profiled AS (
  SELECT f.manifest_pos, f.feature_name, CASE WHEN s.n >= 4 AND s.m2 > 0 THEN s.g END AS kurtosis
  FROM numeric_features f LEFT JOIN numeric_stats s USING (feature_name)
)
SELECT manifest_pos, feature_name, kurtosis FROM profiled WHERE kurtosis < -2 OR kurtosis > 2
