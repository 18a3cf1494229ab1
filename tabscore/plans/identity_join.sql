-- Every matching pair of transaction and identity rows.
SELECT t.transaction_id, t.is_fraud, t.txn_dt, t.amount, t.card1, t.product_cd,
       i.id_01, i.id_15, i.id_31, i.device_type, i.device_info
FROM txn_train t JOIN txn_identity i USING (transaction_id)
