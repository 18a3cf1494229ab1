-- Categorical manifest features over the labelled joined rows; values compared exactly.
-- Each value's frequency and its index by descending frequency, ties by code point.
WITH labelled AS (
  SELECT t.*, i.* EXCLUDE (transaction_id)
  FROM txn_train t JOIN txn_identity i USING (transaction_id)
  WHERE t.is_fraud IN (0, 1)
), category_values AS (
  UNPIVOT (SELECT
    product_cd, card4, card6, p_emaildomain, r_emaildomain, id_12, id_15, id_16, id_28, id_29,
    id_31, id_35, id_36, id_37, id_38, device_type, device_info
  FROM labelled)
  ON COLUMNS(*) INTO NAME feature_name VALUE category
), frequencies AS (
  SELECT feature_name, category, count(*) AS frequency FROM category_values GROUP BY ALL
), indexed AS (
  SELECT feature_name, category, frequency,
         (row_number() OVER (PARTITION BY feature_name ORDER BY frequency DESC, category) - 1)::INT AS category_index
  FROM frequencies
)
SELECT feature_name, category, frequency, category_index FROM indexed
