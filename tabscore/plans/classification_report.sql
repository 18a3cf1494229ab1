-- Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.
WITH p AS (
  SELECT t.is_fraud AS y, CASE WHEN t.amount > 500 THEN 1 ELSE 0 END AS yhat
  FROM txn_train t JOIN txn_identity i USING (transaction_id)
  WHERE t.is_fraud IN (0, 1)
), classes AS (
  SELECT y AS c FROM p UNION SELECT yhat FROM p
), counts AS (
  SELECT c,
         (SELECT count(*) FROM p WHERE y = c AND yhat = c) AS tp,
         (SELECT count(*) FROM p WHERE yhat = c) AS pp,
         (SELECT count(*) FROM p WHERE y = c) AS ap
  FROM classes
), per_class AS (
  SELECT CAST(c AS VARCHAR) AS row_label,
         CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS precision,
         CASE WHEN ap > 0 THEN tp / ap ELSE 0 END AS recall,
         ap AS support, tp
  FROM counts
), scored AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM per_class
), total AS (
  SELECT sum(support) AS n, sum(tp) AS tp FROM scored
)
SELECT row_label, precision, recall, f1, support::BIGINT AS support FROM scored
UNION ALL SELECT 'accuracy', tp / n, tp / n, tp / n, n::BIGINT FROM total
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM scored
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM scored
