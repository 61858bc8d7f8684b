SELECT dataset, count(DISTINCT file_name) AS files, count(*) AS deliveries FROM deliveries GROUP BY ALL
