SELECT DISTINCT file_name, city, snapshot_date FROM deliveries WHERE city IS NOT NULL
