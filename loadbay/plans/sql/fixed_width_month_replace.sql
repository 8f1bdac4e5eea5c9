WITH cells AS (
    SELECT map(field_names, [nullif(v, '') FOR v IN field_values]) AS f,
        regexp_extract(
            field['transactiondate'],
            '^[\x00-\x20]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00-\x20]*$',
            ['y', 'm', 'd']
        ) AS ymd
    FROM cut_records
    WHERE table_name = 'club_sales' AND candidate_count = 1 AND list_max(field_values) <> ''
), new_rows AS (
    SELECT f['clubname'], f['clubno'], f['regionno'], f['groupcode'], f['subgroupcode'], f['agenttype'],
        f['campaigncode'], f['campaigntype'],
        try_strptime(
            concat_ws('-', ymd['y'], coalesce(nullif(ymd['m'], ''), '1'), coalesce(nullif(ymd['d'], ''), '1')),
            '%Y-%m-%d'
        )::DATE AS transactiondate,
        try_cast(
            regexp_extract(f['adminfee'], '^[\x00-\x20]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\x00-\x20]*$', 1)
            AS DECIMAL(18, 2)
        ),
        f['primaryindicator'], f['adultindicator'], f['dependantindicator'], f['plusproductindicator'],
        f['familyplusindicator'], f['premierproductindicator'], f['familypremierindicator'], f['rvcyiindicator'],
        f['arindicator'], f['memberno'], f['salesregion'], f['officeno'], f['officename'], f['employeeno'],
        f['agentid'], f['jobcode'], f['rolecode'], f['transtype'], NULL::TIMESTAMP
    FROM cells
)
SELECT b.* EXCLUDE (month) FROM base_rows b ANTI JOIN new_rows n ON month = strftime(n.transactiondate, '%Y%m')
UNION ALL
SELECT * FROM new_rows
