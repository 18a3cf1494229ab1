-- Numeric manifest features over the labelled joined rows (values neither null nor NaN).
-- Sample standard deviation after mean filling of each feature selected for scaling.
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
    'id_06', 'id_11', 'id_13', 'id_17', 'id_19', 'id_20')), filled AS (
  UNPIVOT (SELECT

    coalesce(CASE WHEN NOT isnan(CAST(txn_dt AS DOUBLE)) THEN CAST(txn_dt AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'txn_dt')) AS txn_dt,
    coalesce(CASE WHEN NOT isnan(CAST(amount AS DOUBLE)) THEN CAST(amount AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'amount')) AS amount,
    coalesce(CASE WHEN NOT isnan(CAST(card1 AS DOUBLE)) THEN CAST(card1 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'card1')) AS card1,
    coalesce(CASE WHEN NOT isnan(CAST(card2 AS DOUBLE)) THEN CAST(card2 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'card2')) AS card2,
    coalesce(CASE WHEN NOT isnan(CAST(card3 AS DOUBLE)) THEN CAST(card3 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'card3')) AS card3,
    coalesce(CASE WHEN NOT isnan(CAST(card5 AS DOUBLE)) THEN CAST(card5 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'card5')) AS card5,
    coalesce(CASE WHEN NOT isnan(CAST(c1 AS DOUBLE)) THEN CAST(c1 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'c1')) AS c1,
    coalesce(CASE WHEN NOT isnan(CAST(c3 AS DOUBLE)) THEN CAST(c3 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'c3')) AS c3,
    coalesce(CASE WHEN NOT isnan(CAST(c8 AS DOUBLE)) THEN CAST(c8 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'c8')) AS c8,
    coalesce(CASE WHEN NOT isnan(CAST(d1 AS DOUBLE)) THEN CAST(d1 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'd1')) AS d1,
    coalesce(CASE WHEN NOT isnan(CAST(d10 AS DOUBLE)) THEN CAST(d10 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'd10')) AS d10,
    coalesce(CASE WHEN NOT isnan(CAST(v2 AS DOUBLE)) THEN CAST(v2 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v2')) AS v2,
    coalesce(CASE WHEN NOT isnan(CAST(v6 AS DOUBLE)) THEN CAST(v6 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v6')) AS v6,
    coalesce(CASE WHEN NOT isnan(CAST(v10 AS DOUBLE)) THEN CAST(v10 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v10')) AS v10,
    coalesce(CASE WHEN NOT isnan(CAST(v14 AS DOUBLE)) THEN CAST(v14 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v14')) AS v14,
    coalesce(CASE WHEN NOT isnan(CAST(v18 AS DOUBLE)) THEN CAST(v18 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v18')) AS v18,
    coalesce(CASE WHEN NOT isnan(CAST(v22 AS DOUBLE)) THEN CAST(v22 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v22')) AS v22,
    coalesce(CASE WHEN NOT isnan(CAST(v26 AS DOUBLE)) THEN CAST(v26 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v26')) AS v26,
    coalesce(CASE WHEN NOT isnan(CAST(v30 AS DOUBLE)) THEN CAST(v30 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v30')) AS v30,
    coalesce(CASE WHEN NOT isnan(CAST(v34 AS DOUBLE)) THEN CAST(v34 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v34')) AS v34,
    coalesce(CASE WHEN NOT isnan(CAST(v38 AS DOUBLE)) THEN CAST(v38 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v38')) AS v38,
    coalesce(CASE WHEN NOT isnan(CAST(v42 AS DOUBLE)) THEN CAST(v42 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v42')) AS v42,
    coalesce(CASE WHEN NOT isnan(CAST(v46 AS DOUBLE)) THEN CAST(v46 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v46')) AS v46,
    coalesce(CASE WHEN NOT isnan(CAST(v50 AS DOUBLE)) THEN CAST(v50 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v50')) AS v50,
    coalesce(CASE WHEN NOT isnan(CAST(v54 AS DOUBLE)) THEN CAST(v54 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v54')) AS v54,
    coalesce(CASE WHEN NOT isnan(CAST(v58 AS DOUBLE)) THEN CAST(v58 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v58')) AS v58,
    coalesce(CASE WHEN NOT isnan(CAST(v62 AS DOUBLE)) THEN CAST(v62 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v62')) AS v62,
    coalesce(CASE WHEN NOT isnan(CAST(v66 AS DOUBLE)) THEN CAST(v66 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v66')) AS v66,
    coalesce(CASE WHEN NOT isnan(CAST(v70 AS DOUBLE)) THEN CAST(v70 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v70')) AS v70,
    coalesce(CASE WHEN NOT isnan(CAST(v74 AS DOUBLE)) THEN CAST(v74 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v74')) AS v74,
    coalesce(CASE WHEN NOT isnan(CAST(v78 AS DOUBLE)) THEN CAST(v78 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v78')) AS v78,
    coalesce(CASE WHEN NOT isnan(CAST(v82 AS DOUBLE)) THEN CAST(v82 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v82')) AS v82,
    coalesce(CASE WHEN NOT isnan(CAST(v86 AS DOUBLE)) THEN CAST(v86 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v86')) AS v86,
    coalesce(CASE WHEN NOT isnan(CAST(v90 AS DOUBLE)) THEN CAST(v90 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v90')) AS v90,
    coalesce(CASE WHEN NOT isnan(CAST(v94 AS DOUBLE)) THEN CAST(v94 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v94')) AS v94,
    coalesce(CASE WHEN NOT isnan(CAST(v98 AS DOUBLE)) THEN CAST(v98 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v98')) AS v98,
    coalesce(CASE WHEN NOT isnan(CAST(v102 AS DOUBLE)) THEN CAST(v102 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v102')) AS v102,
    coalesce(CASE WHEN NOT isnan(CAST(v106 AS DOUBLE)) THEN CAST(v106 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v106')) AS v106,
    coalesce(CASE WHEN NOT isnan(CAST(v110 AS DOUBLE)) THEN CAST(v110 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v110')) AS v110,
    coalesce(CASE WHEN NOT isnan(CAST(v114 AS DOUBLE)) THEN CAST(v114 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v114')) AS v114,
    coalesce(CASE WHEN NOT isnan(CAST(v118 AS DOUBLE)) THEN CAST(v118 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v118')) AS v118,
    coalesce(CASE WHEN NOT isnan(CAST(v122 AS DOUBLE)) THEN CAST(v122 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v122')) AS v122,
    coalesce(CASE WHEN NOT isnan(CAST(v126 AS DOUBLE)) THEN CAST(v126 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v126')) AS v126,
    coalesce(CASE WHEN NOT isnan(CAST(v130 AS DOUBLE)) THEN CAST(v130 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v130')) AS v130,
    coalesce(CASE WHEN NOT isnan(CAST(v134 AS DOUBLE)) THEN CAST(v134 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v134')) AS v134,
    coalesce(CASE WHEN NOT isnan(CAST(v138 AS DOUBLE)) THEN CAST(v138 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'v138')) AS v138,
    coalesce(CASE WHEN NOT isnan(CAST(id_01 AS DOUBLE)) THEN CAST(id_01 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'id_01')) AS id_01,
    coalesce(CASE WHEN NOT isnan(CAST(id_02 AS DOUBLE)) THEN CAST(id_02 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'id_02')) AS id_02,
    coalesce(CASE WHEN NOT isnan(CAST(id_05 AS DOUBLE)) THEN CAST(id_05 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'id_05')) AS id_05,
    coalesce(CASE WHEN NOT isnan(CAST(id_06 AS DOUBLE)) THEN CAST(id_06 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'id_06')) AS id_06,
    coalesce(CASE WHEN NOT isnan(CAST(id_11 AS DOUBLE)) THEN CAST(id_11 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'id_11')) AS id_11,
    coalesce(CASE WHEN NOT isnan(CAST(id_13 AS DOUBLE)) THEN CAST(id_13 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'id_13')) AS id_13,
    coalesce(CASE WHEN NOT isnan(CAST(id_17 AS DOUBLE)) THEN CAST(id_17 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'id_17')) AS id_17,
    coalesce(CASE WHEN NOT isnan(CAST(id_19 AS DOUBLE)) THEN CAST(id_19 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'id_19')) AS id_19,
    coalesce(CASE WHEN NOT isnan(CAST(id_20 AS DOUBLE)) THEN CAST(id_20 AS DOUBLE) END, (SELECT mean_value FROM numeric_stats WHERE feature_name = 'id_20')) AS id_20
  FROM labelled)
  ON COLUMNS(*) INTO NAME feature_name VALUE v
), selected AS (
  SELECT feature_name FROM numeric_stats s
  WHERE CASE WHEN s.n >= 4 AND s.m2 > 0 THEN s.g END < -2 OR CASE WHEN s.n >= 4 AND s.m2 > 0 THEN s.g END > 2
)
SELECT feature_name, stddev_samp(v) AS std_value
FROM filled WHERE feature_name IN (SELECT feature_name FROM selected)
GROUP BY feature_name
