-- Contracts with their start time, null unless well formed.
SELECT *, CASE WHEN strftime(try_strptime(startdate, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = startdate
               THEN try_strptime(startdate, '%Y-%m-%d %H:%M:%S') END AS started
FROM crm_contract
