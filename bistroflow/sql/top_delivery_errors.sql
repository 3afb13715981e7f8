-- The ten most frequent error texts per backend.
WITH c AS (SELECT backend, error, count(*) AS attempts FROM send_attempts WHERE error IS NOT NULL GROUP BY 1, 2)
SELECT backend, CAST(rank AS INTEGER) AS rank, error, attempts FROM (
    SELECT *, row_number() OVER (PARTITION BY backend ORDER BY attempts DESC, error COLLATE "binary") AS rank FROM c
) WHERE rank <= 10
