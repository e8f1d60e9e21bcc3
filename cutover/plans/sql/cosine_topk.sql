WITH q AS (SELECT CAST(embedding AS DOUBLE[]) AS v FROM embeddings ORDER BY vec_id LIMIT 1),
d AS (
  SELECT e.vec_id, 1 - list_dot_product(CAST(e.embedding AS DOUBLE[]), q.v)
         / sqrt(list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(e.embedding AS DOUBLE[])) * list_dot_product(q.v, q.v)) AS distance
  FROM embeddings e, q
  WHERE len(e.embedding) = len(q.v) AND list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(e.embedding AS DOUBLE[])) > 0
)
SELECT vec_id, distance, CAST(ROW_NUMBER() OVER (ORDER BY distance, vec_id) AS INTEGER) AS rank
FROM d ORDER BY distance, vec_id LIMIT 10
