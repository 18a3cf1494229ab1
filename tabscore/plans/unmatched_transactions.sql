-- Distinct transactions without an identity row, with how often each occurs.
SELECT t.transaction_id,
       any_value(t.is_fraud) AS is_fraud,
       any_value(t.txn_dt) AS txn_dt,
       any_value(t.amount) AS amount,
       count(*) AS txn_rows
FROM txn_train t
WHERE NOT EXISTS (SELECT 1 FROM txn_identity i WHERE i.transaction_id = t.transaction_id)
GROUP BY t.transaction_id
