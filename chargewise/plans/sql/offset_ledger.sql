WITH keyed AS (
  SELECT group_id, regexp_extract(field, '^(.*)-[^-]*$', 1) AS topic,
         TRY_CAST(regexp_extract(field, '-([^-]*)$', 1) AS INTEGER) AS "partition",
         until_offset, written_at, write_id
  FROM offset_commits
  WHERE regexp_full_match(field, '.*-(0|[1-9][0-9]*)') AND TRY_CAST(regexp_extract(field, '-([^-]*)$', 1) AS INTEGER) IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY written_at DESC, write_id DESC) AS rn
  FROM keyed
)
SELECT group_id, topic, "partition",
       CASE WHEN regexp_full_match(until_offset, '[+-]?[0-9]+') THEN TRY_CAST(until_offset AS BIGINT) END AS until_offset,
       written_at
FROM latest WHERE rn = 1
