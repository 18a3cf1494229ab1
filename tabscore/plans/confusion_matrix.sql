-- Rows per (true label, rule-based prediction amount > 500) over the labelled joined table.
SELECT t.is_fraud AS label, CASE WHEN t.amount > 500 THEN 1 ELSE 0 END AS prediction, count(*) AS rows
FROM txn_train t JOIN txn_identity i USING (transaction_id)
WHERE t.is_fraud IN (0, 1)
GROUP BY 1, 2
