-- Asset rows with their creation time, null unless well formed.
SELECT *, CASE WHEN strftime(try_strptime(createddate, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = createddate
               THEN try_strptime(createddate, '%Y-%m-%d %H:%M:%S') END AS created
FROM crm_asset
