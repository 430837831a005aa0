-- uses: user_directory_replay
SELECT * EXCLUDE (deleted_at, deleted_by), count(*) OVER (PARTITION BY tenant_id) AS total,
       (row_number() OVER listing - 1) // 100 * 100 AS page_offset,
       ((row_number() OVER listing - 1) % 100 + 1)::INT AS row_no
FROM user_directory_replay WHERE deleted_at IS NULL
WINDOW listing AS (PARTITION BY tenant_id ORDER BY created_at, subject_id)
