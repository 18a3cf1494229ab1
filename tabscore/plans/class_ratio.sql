-- Genuine and fraud rows of the labelled joined table, their ratio and the whole number of copies.
WITH labelled AS (
  SELECT t.is_fraud FROM txn_train t JOIN txn_identity i USING (transaction_id) WHERE t.is_fraud IN (0, 1)
), counts AS (
  SELECT count(*) FILTER (WHERE is_fraud = 0) AS majority_rows,
         count(*) FILTER (WHERE is_fraud = 1) AS minority_rows
  FROM labelled
)
SELECT majority_rows, minority_rows,
       CASE WHEN minority_rows > 0 THEN majority_rows::DOUBLE / minority_rows END AS ratio,
       CASE WHEN minority_rows > 0
            THEN greatest(round_even(majority_rows::DOUBLE / minority_rows, 0), 1)::BIGINT END AS copies
FROM counts
