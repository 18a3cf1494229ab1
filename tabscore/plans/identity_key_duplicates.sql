-- Identity keys with more than one row: row count and number of distinct whole rows.
WITH versions AS (
  SELECT *, count(*) AS n FROM txn_identity GROUP BY ALL
)
SELECT transaction_id, sum(n)::BIGINT AS identity_rows, count(*)::BIGINT AS distinct_versions
FROM versions
GROUP BY transaction_id
HAVING sum(n) > 1
