-- Genuine rows once, fraud rows round-half-even(genuine / fraud) times.
WITH labelled AS (
  SELECT t.transaction_id, t.is_fraud
  FROM txn_train t JOIN txn_identity i USING (transaction_id)
  WHERE t.is_fraud IN (0, 1)
), ratio AS (
  SELECT greatest(round_even(count(*) FILTER (WHERE is_fraud = 0)::DOUBLE
                             / count(*) FILTER (WHERE is_fraud = 1), 0), 1)::BIGINT AS copies
  FROM labelled
)
SELECT l.transaction_id, l.is_fraud,
       unnest(generate_series(1, CASE WHEN l.is_fraud = 1 THEN r.copies ELSE 1 END))::INT AS copy_no
FROM labelled l, ratio r
