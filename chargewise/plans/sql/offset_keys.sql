SELECT write_id, field,
       CASE WHEN regexp_full_match(field, '.*-(0|[1-9][0-9]*)') AND TRY_CAST(regexp_extract(field, '-([^-]*)$', 1) AS INTEGER) IS NOT NULL
            THEN regexp_extract(field, '^(.*)-[^-]*$', 1) END AS topic,
       CASE WHEN regexp_full_match(field, '.*-(0|[1-9][0-9]*)')
            THEN TRY_CAST(regexp_extract(field, '-([^-]*)$', 1) AS INTEGER) END AS "partition",
       CASE WHEN regexp_full_match(field, '.*-(0|[1-9][0-9]*)') AND TRY_CAST(regexp_extract(field, '-([^-]*)$', 1) AS INTEGER) IS NOT NULL
            THEN field END AS rebuilt
FROM offset_commits
