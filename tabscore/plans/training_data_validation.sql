-- One-row quality report on the raw training inputs.
SELECT
  (SELECT count(*) FROM txn_train) AS txn_rows,
  (SELECT count(DISTINCT transaction_id) FROM txn_train) AS txn_ids,
  (SELECT count(*) FROM txn_train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_train)) AS txn_repeat_rows,
  (SELECT count(*) FROM txn_train WHERE is_fraud IS NULL) AS null_labels,
  (SELECT count(*) FROM txn_train WHERE is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1)) AS other_labels,
  (SELECT count(*) FROM txn_identity) AS identity_rows,
  (SELECT count(DISTINCT transaction_id) FROM txn_identity) AS identity_ids,
  (SELECT count(*) FROM (SELECT transaction_id FROM txn_identity GROUP BY 1 HAVING count(*) > 1)) AS identity_repeat_ids,
  (SELECT count(*) FROM txn_identity i
     WHERE NOT EXISTS (SELECT 1 FROM txn_train t WHERE t.transaction_id = i.transaction_id)) AS identity_orphan_rows,
  (SELECT count(DISTINCT transaction_id) FROM txn_train t
     WHERE NOT EXISTS (SELECT 1 FROM txn_identity i WHERE i.transaction_id = t.transaction_id)) AS txn_ids_without_identity,
  (SELECT count(*) FROM txn_train t JOIN txn_identity i USING (transaction_id)) AS joined_rows
