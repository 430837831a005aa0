-- uses: distinct_events
WITH probes AS (
    SELECT occurred_at::DATE AS check_date,
           [coalesce(c ->> 'name', '') FOR c IN json_extract(body, '$.checks[*]') IF (c ->> 'status') = 'unhealthy']
               AS failing
    FROM distinct_events WHERE event_name = 'health.checked' AND json_type(body, '$.checks') = 'ARRAY'
)
SELECT check_date, count(*) AS probes,
       count(*) FILTER (len([name FOR name IN failing IF name != 'integrations']) > 0) AS unhealthy_probes,
       count(*) FILTER (list_contains(failing, 'integrations')) AS integration_failures,
       if(unhealthy_probes > 0, 'unhealthy', 'healthy') AS overall_status
FROM probes GROUP BY check_date
