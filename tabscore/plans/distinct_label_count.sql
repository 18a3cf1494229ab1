-- Distinct label values of the joined table; null counts as one value.
SELECT count(*) AS labels
FROM (SELECT DISTINCT t.is_fraud FROM txn_train t JOIN txn_identity i USING (transaction_id))
