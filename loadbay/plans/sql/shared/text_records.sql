SELECT file_id, line_no, line_text, field_count, column_count, spare,
    v[1] AS clubname, v[2] AS clubno, v[3] AS regionno, v[4] AS groupcode, v[5] AS subgroupcode, v[6] AS agenttype,
    v[7] AS campaigncode, v[8] AS campaigntype, v[9] AS transactiondate, v[10] AS adminfee,
    v[11] AS primaryindicator, v[12] AS adultindicator, v[13] AS dependantindicator, v[14] AS plusproductindicator,
    v[15] AS familyplusindicator, v[16] AS premierproductindicator, v[17] AS familypremierindicator,
    v[18] AS rvcyiindicator, v[19] AS arindicator, v[20] AS memberno, v[21] AS salesregion, v[22] AS officeno,
    v[23] AS officename, v[24] AS employeeno, v[25] AS agentid, v[26] AS jobcode, v[27] AS rolecode, v[28] AS transtype
FROM (
    SELECT file_id, line_no, line_text, len(fields) AS field_count, column_count,
        if(column_count = 29, fields[29], NULL) AS spare, list_select(fields, places) AS v
    FROM split_lines
    JOIN (SELECT * FROM headers WHERE verdict = 'accepted') USING (file_id)
    WHERE NOT is_header
)
