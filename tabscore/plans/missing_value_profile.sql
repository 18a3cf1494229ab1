-- Nulls and NaNs of every manifest column over the joined table (every matching pair a row).
WITH joined AS (
  SELECT t.*, i.* EXCLUDE (transaction_id)
  FROM txn_train t JOIN txn_identity i USING (transaction_id)
), per_column AS (
  SELECT 0 AS manifest_pos, 'is_fraud' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE is_fraud IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 1 AS manifest_pos, 'txn_dt' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE txn_dt IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 2 AS manifest_pos, 'amount' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS nulls, count(*) FILTER (WHERE isnan(amount)) AS nans FROM joined
  UNION ALL
  SELECT 3 AS manifest_pos, 'product_cd' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE product_cd IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 4 AS manifest_pos, 'card1' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE card1 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 5 AS manifest_pos, 'card2' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE card2 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(card2)) AS nans FROM joined
  UNION ALL
  SELECT 6 AS manifest_pos, 'card3' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE card3 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(card3)) AS nans FROM joined
  UNION ALL
  SELECT 7 AS manifest_pos, 'card4' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE card4 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 8 AS manifest_pos, 'card5' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE card5 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(card5)) AS nans FROM joined
  UNION ALL
  SELECT 9 AS manifest_pos, 'card6' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE card6 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 10 AS manifest_pos, 'p_emaildomain' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE p_emaildomain IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 11 AS manifest_pos, 'r_emaildomain' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE r_emaildomain IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 12 AS manifest_pos, 'c1' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE c1 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(c1)) AS nans FROM joined
  UNION ALL
  SELECT 13 AS manifest_pos, 'c3' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE c3 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(c3)) AS nans FROM joined
  UNION ALL
  SELECT 14 AS manifest_pos, 'c8' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE c8 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(c8)) AS nans FROM joined
  UNION ALL
  SELECT 15 AS manifest_pos, 'd1' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE d1 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(d1)) AS nans FROM joined
  UNION ALL
  SELECT 16 AS manifest_pos, 'd10' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE d10 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(d10)) AS nans FROM joined
  UNION ALL
  SELECT 17 AS manifest_pos, 'v2' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v2 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v2)) AS nans FROM joined
  UNION ALL
  SELECT 18 AS manifest_pos, 'v6' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v6 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v6)) AS nans FROM joined
  UNION ALL
  SELECT 19 AS manifest_pos, 'v10' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v10 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v10)) AS nans FROM joined
  UNION ALL
  SELECT 20 AS manifest_pos, 'v14' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v14 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v14)) AS nans FROM joined
  UNION ALL
  SELECT 21 AS manifest_pos, 'v18' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v18 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v18)) AS nans FROM joined
  UNION ALL
  SELECT 22 AS manifest_pos, 'v22' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v22 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v22)) AS nans FROM joined
  UNION ALL
  SELECT 23 AS manifest_pos, 'v26' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v26 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v26)) AS nans FROM joined
  UNION ALL
  SELECT 24 AS manifest_pos, 'v30' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v30 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v30)) AS nans FROM joined
  UNION ALL
  SELECT 25 AS manifest_pos, 'v34' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v34 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v34)) AS nans FROM joined
  UNION ALL
  SELECT 26 AS manifest_pos, 'v38' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v38 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v38)) AS nans FROM joined
  UNION ALL
  SELECT 27 AS manifest_pos, 'v42' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v42 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v42)) AS nans FROM joined
  UNION ALL
  SELECT 28 AS manifest_pos, 'v46' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v46 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v46)) AS nans FROM joined
  UNION ALL
  SELECT 29 AS manifest_pos, 'v50' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v50 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v50)) AS nans FROM joined
  UNION ALL
  SELECT 30 AS manifest_pos, 'v54' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v54 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v54)) AS nans FROM joined
  UNION ALL
  SELECT 31 AS manifest_pos, 'v58' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v58 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v58)) AS nans FROM joined
  UNION ALL
  SELECT 32 AS manifest_pos, 'v62' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v62 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v62)) AS nans FROM joined
  UNION ALL
  SELECT 33 AS manifest_pos, 'v66' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v66 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v66)) AS nans FROM joined
  UNION ALL
  SELECT 34 AS manifest_pos, 'v70' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v70 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v70)) AS nans FROM joined
  UNION ALL
  SELECT 35 AS manifest_pos, 'v74' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v74 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v74)) AS nans FROM joined
  UNION ALL
  SELECT 36 AS manifest_pos, 'v78' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v78 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v78)) AS nans FROM joined
  UNION ALL
  SELECT 37 AS manifest_pos, 'v82' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v82 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v82)) AS nans FROM joined
  UNION ALL
  SELECT 38 AS manifest_pos, 'v86' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v86 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v86)) AS nans FROM joined
  UNION ALL
  SELECT 39 AS manifest_pos, 'v90' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v90 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v90)) AS nans FROM joined
  UNION ALL
  SELECT 40 AS manifest_pos, 'v94' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v94 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v94)) AS nans FROM joined
  UNION ALL
  SELECT 41 AS manifest_pos, 'v98' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v98 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v98)) AS nans FROM joined
  UNION ALL
  SELECT 42 AS manifest_pos, 'v102' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v102 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v102)) AS nans FROM joined
  UNION ALL
  SELECT 43 AS manifest_pos, 'v106' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v106 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v106)) AS nans FROM joined
  UNION ALL
  SELECT 44 AS manifest_pos, 'v110' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v110 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v110)) AS nans FROM joined
  UNION ALL
  SELECT 45 AS manifest_pos, 'v114' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v114 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v114)) AS nans FROM joined
  UNION ALL
  SELECT 46 AS manifest_pos, 'v118' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v118 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v118)) AS nans FROM joined
  UNION ALL
  SELECT 47 AS manifest_pos, 'v122' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v122 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v122)) AS nans FROM joined
  UNION ALL
  SELECT 48 AS manifest_pos, 'v126' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v126 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v126)) AS nans FROM joined
  UNION ALL
  SELECT 49 AS manifest_pos, 'v130' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v130 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v130)) AS nans FROM joined
  UNION ALL
  SELECT 50 AS manifest_pos, 'v134' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v134 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v134)) AS nans FROM joined
  UNION ALL
  SELECT 51 AS manifest_pos, 'v138' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE v138 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v138)) AS nans FROM joined
  UNION ALL
  SELECT 52 AS manifest_pos, 'id_01' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_01 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(id_01)) AS nans FROM joined
  UNION ALL
  SELECT 53 AS manifest_pos, 'id_02' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_02 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(id_02)) AS nans FROM joined
  UNION ALL
  SELECT 54 AS manifest_pos, 'id_05' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_05 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(id_05)) AS nans FROM joined
  UNION ALL
  SELECT 55 AS manifest_pos, 'id_06' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_06 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(id_06)) AS nans FROM joined
  UNION ALL
  SELECT 56 AS manifest_pos, 'id_11' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_11 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(id_11)) AS nans FROM joined
  UNION ALL
  SELECT 57 AS manifest_pos, 'id_12' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_12 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 58 AS manifest_pos, 'id_13' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_13 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(id_13)) AS nans FROM joined
  UNION ALL
  SELECT 59 AS manifest_pos, 'id_15' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_15 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 60 AS manifest_pos, 'id_16' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_16 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 61 AS manifest_pos, 'id_17' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_17 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(id_17)) AS nans FROM joined
  UNION ALL
  SELECT 62 AS manifest_pos, 'id_19' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_19 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(id_19)) AS nans FROM joined
  UNION ALL
  SELECT 63 AS manifest_pos, 'id_20' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_20 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(id_20)) AS nans FROM joined
  UNION ALL
  SELECT 64 AS manifest_pos, 'id_28' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_28 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 65 AS manifest_pos, 'id_29' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_29 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 66 AS manifest_pos, 'id_31' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_31 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 67 AS manifest_pos, 'id_35' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_35 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 68 AS manifest_pos, 'id_36' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_36 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 69 AS manifest_pos, 'id_37' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_37 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 70 AS manifest_pos, 'id_38' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE id_38 IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 71 AS manifest_pos, 'device_type' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE device_type IS NULL) AS nulls, 0 AS nans FROM joined
  UNION ALL
  SELECT 72 AS manifest_pos, 'device_info' AS feature_name, count(*) AS rows, count(*) FILTER (WHERE device_info IS NULL) AS nulls, 0 AS nans FROM joined
)
SELECT manifest_pos::INT AS manifest_pos, feature_name, rows::BIGINT AS rows, nulls::BIGINT AS nulls, nans::BIGINT AS nans,
       CASE WHEN rows > 0 THEN (nulls + nans)::DOUBLE / rows END AS missing_share
FROM per_column
