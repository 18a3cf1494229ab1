-- Class index of each label: commonest first, ties by ascending text.
WITH counts AS (
  SELECT t.is_fraud AS label_value, count(*) AS rows
  FROM txn_train t JOIN txn_identity i USING (transaction_id)
  WHERE t.is_fraud IN (0, 1)
  GROUP BY 1
)
SELECT label_value, rows,
       (row_number() OVER (ORDER BY rows DESC, CAST(label_value AS VARCHAR)) - 1)::DOUBLE AS label_index
FROM counts
