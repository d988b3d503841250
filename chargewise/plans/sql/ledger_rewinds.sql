WITH w AS (
  SELECT write_id, group_id, field, until_offset, written_at,
         CASE WHEN regexp_full_match(until_offset, '[+-]?[0-9]+') THEN TRY_CAST(until_offset AS BIGINT) END AS v
  FROM offset_commits
), p AS (
  SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY group_id, field ORDER BY written_at, write_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM w
)
SELECT write_id, group_id, field, CASE WHEN v IS NULL THEN 'invalid' ELSE 'rewind' END AS kind,
       until_offset, CASE WHEN v IS NOT NULL THEN prev END AS previous_offset, written_at
FROM p WHERE v IS NULL OR v < prev
