-- uses: landed_replies
WITH latest AS (
    SELECT * FROM landed_replies WHERE is_good AND service_name = 'sis_yetkili_firma_donem_sube_depo'
    QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY called_at DESC, call_id DESC) = 1
), firms AS (
    SELECT *, firm -> '$.donemler[*]' AS periods, firm -> '$.subeler[*]' AS branches
    FROM (SELECT tenant_id, unnest(entries) AS firm FROM latest)
), by_period AS (
    SELECT *, unnest(if(len(periods) > 0, periods, [NULL])) AS period FROM firms
), by_branch AS (
    SELECT *, branch -> '$.depolar[*]' AS depots
    FROM (SELECT *, unnest(if(len(branches) > 0, branches, [NULL])) AS branch FROM by_period)
)
SELECT tenant_id, try_cast(firm ->> 'firmakodu' AS INT) AS firm_no, firm ->> 'firmaadi' AS firm_name,
       try_cast(period ->> 'donemkodu' AS INT) AS period_no, branch ->> 'subekodu' AS branch_code,
       unnest(if(len(depots) > 0, depots, [NULL])) ->> 'depokodu' AS depot_code,
       coalesce((period ->> 'ontanimli') = 'true', false) AS default_period,
       coalesce((branch ->> 'ontanimli') = 'true', false) AS default_branch
FROM by_branch
