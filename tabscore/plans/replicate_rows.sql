-- Every transaction row three times, copies numbered 1 to 3.
SELECT transaction_id, is_fraud, amount, unnest(generate_series(1, 3))::INT AS copy_no
FROM txn_train
